"""A keyed table maintained by streaming upserts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.operators.resample import dedup_keep_last
from macroloom.storage.versions import Versions


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the last row per key by `order`, with ties going to the latest batch.

    Each batch writes only its own rows or compacts them with the most recent versions, so write cost
    does not grow with table size.
    """

    versions: Versions
    keys: Sequence[str]
    order: Sequence[str] = ()

    def upsert(
        self, updates_df: DataFrame, batch_id: int, **reports: DataFrame
    ) -> None:
        """Upsert a batch and write its data quality reports in the same commit.

        Batch IDs must increase. A batch replayed after a restart is detected and skipped.
        """
        last_batch_id = self.versions.last_notes().get("batch_id", -math.inf)
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.versions.root.path} is ahead of the stream's checkpoint"
            )
        if batch_id == last_batch_id:
            # A stateful query only commits its state when its output is consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        updates_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if versions_to_compact := self.versions.due_for_merging():
            updates_df = self._resolve(
                self.versions.load_all("rows", numbers=versions_to_compact).unionByName(
                    updates_df
                )
            )
        with self.versions.new(versions_to_compact, batch_id=batch_id) as version:
            version.save("rows", updates_df)
            for name, issues_df in reports.items():
                version.report(name, issues_df)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        if not self.versions.last():
            raise FileNotFoundError(
                f"no batch has been written to {self.versions.root.path}"
            )
        return self._resolve(self.versions.load_all("rows")).drop("batch_id")

    def _resolve(self, changes_df: DataFrame) -> DataFrame:
        return dedup_keep_last(changes_df, self.keys, [*self.order, "batch_id"])
