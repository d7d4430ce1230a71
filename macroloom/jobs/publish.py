"""Published state: each entity's history, monthly and daily panels, and rendered document.

A version is either a full snapshot or a delta of the entities its run changed, and readers resolve each entity
from the latest version containing it. History is hash-bucketed by entity, and a run reads only the affected
buckets, so its I/O scales with the size of the change rather than the size of the state.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.jobs.parallel import run_in_parallel
from macroloom.operators.clean import union_by_name
from macroloom.operators.history import STATE_SCHEMA
from macroloom.operators.panels import RETENTION, daily_panel, monthly_panel
from macroloom.sources.sizing import get_initial_partitions
from macroloom.sources.snapshots import (
    parse_sections,
    read_documents,
    render_documents,
    write_documents,
)
from macroloom.storage import Folder, Slots, Versions, bucket_share, save_bucketed

HISTORY = "history"
DOCUMENTS = "documents"
ENTITIES = "changed_entities"
PANELS = {
    "monthly_panel": (monthly_panel, "month"),
    "daily_panel": (daily_panel, "day"),
}
SCHEMAS = {HISTORY: STATE_SCHEMA, ENTITIES: "entity string"}


@dataclass(frozen=True)
class Publication:
    """Versioned state in an output folder. `keep` sets how many of the latest panel rows to retain per grain."""

    versions: Versions
    keep: Mapping[str, int] = field(default_factory=RETENTION.copy)

    def history(self) -> DataFrame:
        """Return the stored cells, each with its source observation."""
        return self.table(HISTORY)

    def history_of(self, entities: DataFrame, slots: Slots) -> DataFrame:
        """Return the stored cells for `entities`, reading only the buckets for their `slots`."""
        return self._resolve(HISTORY, self.versions.live(), slots).join(
            entities, "entity", "left_semi"
        )

    def history_share(self) -> Column:
        """Return a partition key that makes each task write to few buckets. Large entities are split by series."""
        root = self.versions.root
        return bucket_share(root, "series", get_initial_partitions(root.spark))

    def documents(self) -> DataFrame:
        """Return the `entity` and `body` of the published documents."""
        return self.table(DOCUMENTS)

    def table(self, name: str, as_of: int | None = None) -> DataFrame:
        """Read the history, a panel or the documents at version `as_of`, defaulting to the latest."""
        if not self.versions.last():
            raise FileNotFoundError(
                f"nothing has been published in {self.versions.root.path}"
            )
        return self._resolve(name, self.versions.live(as_of))

    def progress(self) -> dict:
        """Return the input checkpoints recorded by the jobs."""
        return self.versions.last_notes().get("progress", {})

    def is_current(self, catalog: Catalog) -> bool:
        """Return whether state exists and matches this catalog and retention, as incremental updates require."""
        metadata = self.versions.last_notes()
        return (metadata.get("catalog"), metadata.get("keep")) == (
            catalog.fingerprint,
            dict(self.keep),
        )

    def publish(
        self,
        history: DataFrame,
        catalog: Catalog,
        entities: DataFrame | None = None,
        reports: Mapping[str, DataFrame] | None = None,
        is_dealt: bool = False,
        **progress: object,
    ) -> Folder:
        """Commit and return a version that overwrites the history of `entities` (default: all) with `history`.

        Each entity is rebuilt in full, since a new month shifts the price base of all earlier months. Set
        `is_dealt` if `history` is already partitioned by `history_share`, to avoid another shuffle.
        """
        to_compact = None if entities is None else self.versions.due_for_merging()
        is_full_snapshot = to_compact in (None, self.versions.live())
        metadata = {
            "catalog": catalog.fingerprint,
            "keep": dict(self.keep),
            "progress": self.progress() | progress,
        }

        def filter_changed(df: DataFrame) -> DataFrame:
            return df.join(entities, "entity", "left_semi") if to_compact else df

        def compact(name: str, df: DataFrame) -> DataFrame:
            if not to_compact:
                return df
            return df.unionByName(
                self._resolve(name, to_compact).join(entities, "entity", "left_anti")
            )

        def write_panel(name: str, cells: DataFrame) -> DataFrame:
            build_panel, grain = PANELS[name]
            return filter_changed(
                version.save(
                    name,
                    compact(name, build_panel(cells, catalog, keep=self.keep[grain])),
                )
            )

        def write_state() -> None:
            cells = filter_changed(
                save_bucketed(
                    version,
                    HISTORY,
                    compact(HISTORY, history),
                    is_dealt and not to_compact,
                )
            )
            panels = run_in_parallel(
                version.spark, *(partial(write_panel, name, cells) for name in PANELS)
            )
            write_documents(
                compact(DOCUMENTS, render_documents(*panels)), version / DOCUMENTS
            )
            if not is_full_snapshot:
                version.save(ENTITIES, compact(ENTITIES, entities))

        with self.versions.new(to_compact, **metadata) as version:
            report_writers = (
                partial(version.report, name, report)
                for name, report in (reports or {}).items()
            )
            run_in_parallel(version.spark, write_state, *report_writers)
        return version

    def _resolve(
        self, name: str, numbers: Sequence[int], slots: Slots = None
    ) -> DataFrame:
        def read_version(table: str, number: int) -> DataFrame:
            if table == DOCUMENTS:
                return read_documents(self.versions.open(number) / table)
            return self.versions.load_all(table, SCHEMAS.get(table), [number], slots)

        def union_versions(table: str, start_index: int) -> DataFrame:
            indexed = list(enumerate(numbers))[start_index:]
            return union_by_name(
                [
                    read_version(table, number).withColumn("_age", F.lit(-i))
                    for i, number in indexed
                ]
            )

        if len(numbers) == 1:
            return read_version(name, numbers[0])
        latest_versions = (
            union_versions(ENTITIES, 1)
            .groupBy("entity")
            .agg(F.min("_age").alias("_newest"))
        )
        df = union_versions(name, 0).join(latest_versions, "entity", "left")
        return df.filter(F.col("_age") == F.zeroifnull("_newest")).drop(
            "_age", "_newest"
        )


def read_published_sections(version: Folder) -> DataFrame:
    """Read a version's documents and parse them into sections."""
    return parse_sections(read_documents(version / DOCUMENTS))
