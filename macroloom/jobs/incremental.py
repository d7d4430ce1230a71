"""Incremental refresh jobs: upsert new records into stored history and republish the affected entities."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.jobs.publish import HISTORY, Publication
from macroloom.operators.clean import conform_schema, drop_null_keys, union_by_name
from macroloom.operators.history import filter_catalog_series, upsert_history
from macroloom.operators.resample import DATE_ORDER, SERIES_KEY
from macroloom.sources.tables import SCHEMAS, create_empty_table
from macroloom.storage import Folder, Slots, Versions, save_bucketed, slots_of

RECORD_COLUMNS = (*SERIES_KEY, *DATE_ORDER, "value")


class RecordStore(Protocol):
    """An incrementally loaded store of dated records, e.g. from responses or workbooks. Each load is a version."""

    versions: Versions

    def series_loaded_after(self, load_no: int) -> DataFrame:
        """Return the `entity` and `series` keys loaded after `load_no`."""

    def counted_records(
        self, series: DataFrame | None = None, slots: Slots = None
    ) -> DataFrame:
        """Return the currently accepted records with `RECORD_COLUMNS`, optionally filtered by `series` and `slots`."""


def refresh(
    output: Publication,
    observations: DataFrame,
    catalog: Catalog,
    initial_history: DataFrame | None = None,
) -> Folder:
    """Upsert parsed observations, then commit and return a new version.

    The first run starts from `initial_history`, or from an empty table. Later runs start from the
    committed state, and fail if it is corrupt to avoid data loss. The upsert is
    idempotent, so a run interrupted at any point is safe to retry.
    """
    reports = {"undated_observations": observations.filter(F.isnull("obs_date"))}
    partition_key = output.history_share()
    if output.is_current(catalog):
        with output.versions.staging() as stage:
            changed = (
                drop_null_keys(filter_catalog_series(observations, catalog))
                .select("entity")
                .distinct()
            )
            changed = stage.save("entities", changed)
            merged = upsert_history(
                output.history_of(changed, slots_of(changed)),
                observations,
                catalog,
                partition_key,
            )
            return output.publish(merged, catalog, changed, reports, is_dealt=True)

    if output.versions.last():
        history = output.history()
    elif initial_history is not None:
        history = initial_history
    else:
        history = create_empty_table(observations.sparkSession, "series_history")
    merged = upsert_history(history, observations, catalog, partition_key)
    return output.publish(merged, catalog, reports=reports, is_dealt=True)


def refresh_from_stores(
    output: Publication,
    stores: Mapping[str, RecordStore],
    catalog: Catalog,
    initial_history: DataFrame,
) -> Folder:
    """Apply unprocessed loads from the named stores, then commit and return a new version.

    The state is `initial_history` upserted with all currently accepted records, so `output` must have no other
    writer. A store can be added on any run; omitting one is an error, since its series would be lost.
    A late-arriving primary response retracts its fallback's records, which an upsert cannot express. Each
    changed series is therefore rebuilt, while the entity's other series are left unchanged.
    Each version checkpoints the last loads it covers, so a failure between loading and refreshing loses no data.

    The first run, and any run with a new catalog, saves a bucketed copy of `initial_history`. Other runs
    read only the affected buckets of that copy, the stores and the state.
    """
    checkpoints = output.progress().get("loads_covered", {})
    latest_loads = {name: store.versions.last() for name, store in stores.items()}
    if missing_stores := sorted(checkpoints.keys() - latest_loads.keys()):
        raise ValueError(
            f"{output.versions.root.path} is also fed by {', '.join(missing_stores)}"
        )

    def read_accepted(
        series: DataFrame | None = None, slots: Slots = None
    ) -> DataFrame:
        return union_by_name(
            [
                store.counted_records(series, slots).select(*RECORD_COLUMNS)
                for store in stores.values()
            ]
        )

    baseline = Versions(output.versions.root / "baseline")
    schema = SCHEMAS["series_history"]
    partition_key = output.history_share()
    if not checkpoints or not output.is_current(catalog) or not baseline.last():
        with baseline.new() as version:
            initial_history = save_bucketed(
                version, HISTORY, conform_schema(initial_history, schema)
            )
        history = upsert_history(
            initial_history, read_accepted(), catalog, partition_key
        )
        return output.publish(
            history, catalog, is_dealt=True, loads_covered=latest_loads
        )

    with output.versions.staging() as stage:
        changed = union_by_name(
            [
                store.series_loaded_after(checkpoints.get(name, 0))
                for name, store in stores.items()
            ]
        )
        series = stage.save("series", filter_catalog_series(changed, catalog))
        entities = series.select("entity").distinct()
        slots = slots_of(series)
        unchanged = output.history_of(entities, slots).join(
            series, list(SERIES_KEY), "left_anti"
        )
        baseline_rows = baseline.load_all(HISTORY, schema, slots=slots).join(
            series, list(SERIES_KEY), "left_semi"
        )
        history = upsert_history(
            union_by_name([unchanged, baseline_rows]),
            read_accepted(series, slots),
            catalog,
            partition_key,
        )
        return output.publish(
            history, catalog, entities, is_dealt=True, loads_covered=latest_loads
        )
