"""Load workbooks of every layout into one typed observation table, quarantining rows that have no date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import LOWER_BAND, UPPER_BAND, HeaderRule
from macroloom.functions import ISO
from macroloom.jobs.parallel import run_in_parallel
from macroloom.operators.clean import conform_schema
from macroloom.operators.resample import SERIES_KEY
from macroloom.operators.sheets import extract_sheet_records
from macroloom.sources.workbooks import (
    FILE_KEY,
    decode_workbooks,
    has_layout,
    rejected_files,
)
from macroloom.storage import Slots, Versions, save_bucketed, slots_of

# Date formats used in manually entered sheets.
SHEET_DATE_PATTERNS = ("D/M/YYYY",)

SCHEMAS = {
    "observations": (
        "entity string, series string, obs_date date, value double, file_id bigint, row_no int, "
        "modified_at timestamp_ntz, load_no int"
    ),
    "quarantine": (
        "entity string, file_id bigint, row_no int, date_text string, "
        "cells array<struct<target: string, value: double>>"
    ),
    "files": (
        "file_id bigint, entity string, outcome string, n_rows bigint, n_undated bigint, n_observations bigint, "
        "n_values_lost bigint, first_date date, last_date date, problem string"
    ),
}


@dataclass(frozen=True)
class WorkbookStore:
    """A store of three tables that each load appends to: observations, quarantine and a file ledger.

    Date cells and ISO strings always parse as dates; other text must match one of `date_patterns`. Files are identified
    by `file_id`, and reloading one is a no-op. The observations and ledger are hash-bucketed by entity, and
    a load reads only the ledger buckets that its files map to.
    """

    versions: Versions
    date_patterns: Sequence[str] = ()

    def load(self, files: DataFrame, rules: Sequence[HeaderRule]) -> None:
        """Load new index, band and price level workbooks, updating all tables atomically.

        The version also reports `rejected_files`: files that are unreadable or lack a required column.
        """
        files = files.filter(has_layout())
        new_files = files.join(
            self._table("files", slots=slots_of(files)), "file_id", "left_anti"
        )
        to_compact = self.versions.due_for_merging()
        load_no = self.versions.last() + 1

        def compact(name: str, df: DataFrame) -> DataFrame:
            return conform_schema(df, SCHEMAS[name]).union(
                self.versions.load_all(name, SCHEMAS[name], to_compact)
            )

        with self.versions.staging() as stage, self.versions.new(to_compact) as version:
            cells = stage.save("cells", decode_workbooks(new_files))
            records = extract_sheet_records(
                cells, rules, [ISO, *self.date_patterns], FILE_KEY
            )
            records = stage.save(
                "records", records.withColumnRenamed("sheet_id", "file_id")
            )
            observations = records.select("*", F.inline("observations")).withColumn(
                "load_no", F.lit(load_no)
            )
            rejected = rejected_files(cells, rules)
            saved_observations, *_ = run_in_parallel(
                version.spark,
                lambda: save_bucketed(
                    version, "observations", compact("observations", observations)
                ),
                lambda: version.report(
                    "quarantine",
                    compact("quarantine", records.filter(~F.col("is_dated"))),
                ),
                lambda: version.report("rejected_files", rejected),
            )
            ledger = _ledger(
                new_files,
                records,
                saved_observations,
                version.load("rejected_files", rejected.schema),
            )
            save_bucketed(version, "files", compact("files", ledger))

    def observations(self) -> DataFrame:
        """Return all values from dated rows, with their file and sheet row. Duplicate and future dates are kept."""
        return self._table("observations").drop("modified_at", "load_no")

    def quarantine(self) -> DataFrame:
        """Return the undated rows, including footers, each with its raw date cell and values."""
        return self._table("quarantine")

    def files(self) -> DataFrame:
        """Return each file's counts and `outcome`: `rejected`, `partial` (values were lost), `empty` or `loaded`."""
        return self._table("files")

    def series_loaded_after(self, load_no: int) -> DataFrame:
        """Return the distinct `entity` and `series` keys of observations loaded after `load_no`."""
        observations = self._table(
            "observations",
            [number for number in self.versions.live() if number > load_no],
        )
        return (
            observations.filter(F.col("load_no") > load_no)
            .select(*SERIES_KEY)
            .distinct()
        )

    def counted_records(
        self, series: DataFrame | None = None, slots: Slots = None
    ) -> DataFrame:
        """Deduplicate to one value per series and date for a refresh. `run_id` is the file ID and `seq` the sheet row.

        The most recently modified file with a value takes precedence, regardless of load order; ties go to the highest
        file ID. For duplicate dates within a sheet, the last value is kept. Bands instead use the entire first
        row with any value, so that a sheet's lower and upper limits come from the same row.

        Pass `series`, a DataFrame of entity and series keys, to filter the result, and its `slots` to prune buckets.
        """
        records = self._table("observations", slots=slots)
        is_band = F.col("series").isin(LOWER_BAND, UPPER_BAND)
        first_row_no = F.min("row_no").over(Window.partitionBy("file_id", "obs_date"))
        bands = (
            records.filter(is_band)
            .withColumn("topmost", first_row_no)
            .filter("row_no = topmost")
            .drop("topmost")
        )
        candidates = records.filter(~is_band).union(bands)
        if series is not None:
            candidates = candidates.join(series, list(SERIES_KEY), "left_semi")
        ordered_value = F.struct(
            "modified_at",
            F.col("file_id").alias("run_id"),
            F.col("row_no").alias("seq"),
            "value",
        )
        latest = candidates.groupBy(*SERIES_KEY, "obs_date").agg(
            F.max(ordered_value).alias("newest")
        )
        return latest.select(*SERIES_KEY, "obs_date", "newest.*")

    def _table(
        self, name: str, numbers: Sequence[int] | None = None, slots: Slots = None
    ) -> DataFrame:
        return self.versions.load_all(name, SCHEMAS[name], numbers, slots)


def _ledger(
    files: DataFrame, records: DataFrame, observations: DataFrame, rejected: DataFrame
) -> DataFrame:
    is_undated = ~F.col("is_dated")
    row_stats = records.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_undated).alias("n_undated"),
        F.sum(F.when(is_undated, F.size("cells"))).alias("n_values_lost"),
    )
    observation_stats = observations.groupBy("file_id").agg(
        F.count("*").alias("n_observations"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    ledger = files.select("file_id", "entity")
    for file_details in (
        row_stats,
        observation_stats,
        rejected.select("file_id", "problem"),
    ):
        ledger = ledger.join(file_details, "file_id", "left")
    outcome = (
        F.when(F.isnotnull("problem"), "rejected")
        .when(F.col("n_values_lost") > 0, "partial")
        .when(F.col("n_observations") == 0, "empty")
        .otherwise("loaded")
    )
    return ledger.fillna(
        0, ["n_rows", "n_undated", "n_values_lost", "n_observations"]
    ).withColumn("outcome", outcome)
