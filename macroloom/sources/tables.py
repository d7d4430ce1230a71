"""Schemas and readers for the tables in an input folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    STANDARD_CATALOG,
    STANDARD_HEADER_RULES,
    Catalog,
    HeaderRule,
    header_rules_from_table,
)
from macroloom.functions import nan_to_null
from macroloom.operators.clean import conform_schema
from macroloom.sources.files import document_files, workbook_files
from macroloom.sources.sizing import size_tasks
from macroloom.storage import Folder

SCHEMAS = {
    "payloads": (
        "entity string, source string, feed string, run_id bigint, page_offset int, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    "workbooks": (
        "file_id bigint, entity string, folder string, file_name string, modified_at timestamp_ntz, content binary"
    ),
    "sheet_cells": (
        "sheet_id bigint, entity string, layout string, row_no int, col_no int, cell_text string, is_date boolean"
    ),
    "snapshot_docs": "doc_id bigint, entity string, saved_at timestamp_ntz, body string",
    "snapshot_archive": "doc_id bigint, entity string, saved_at timestamp_ntz, body string",
    "raw_records": (
        "entity string, series string, run_id bigint, seq bigint, "
        "notation string, date_text string, value_text string"
    ),
    "observations": (
        "entity string, series string, obs_date date, value double, source string, "
        "run_id bigint, seq bigint, landed_at timestamp_ntz"
    ),
    "fetch_attempts": (
        "entity string, run_id bigint, series string, source string, outcome string, attempted_at timestamp_ntz"
    ),
    "series_history": "entity string, grain string, series string, period date, value double",
    "series_catalog": "series string, feed string, daily boolean, deflator string, lag_rows int",
    "header_rules": "priority bigint, layout string, match_mode string, pattern string, target string",
}

FILE_READERS = {"workbooks": workbook_files, "snapshot_docs": document_files}

# Target on-disk bytes per task for each table. Tables that explode into more rows get a smaller target.
TASK_BYTES = dict.fromkeys(SCHEMAS, 8 << 20) | {
    "payloads": 4 << 20,
    "workbooks": 4 << 20,
    "snapshot_docs": 2 << 20,
    "snapshot_archive": 2 << 20,
}


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the table's schema, used as job input when a source delivered no data."""
    return conform_schema(spark.range(0).limit(0), SCHEMAS[name])


def with_finite_values(df: DataFrame) -> DataFrame:
    """Replace stored NaN and infinite values with null, as all operators expect."""
    return df.withColumn("value", nan_to_null("value"))


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with a `<name>.parquet` file or directory for each table in `SCHEMAS`.

    The tables in `FILE_READERS` may instead be a directory `<name>` of raw files.
    """

    spark: SparkSession
    data_dir: str

    def location(self, name: str) -> Folder:
        """Return the location of a table's Parquet data."""
        return self._root / f"{name}.parquet"

    def source(self, name: str) -> Folder:
        """Return the location a table is read from: its Parquet data or its raw files."""
        return self._root / name if self._has_plain_files(name) else self.location(name)

    def has(self, name: str) -> bool:
        """Return whether the table exists, as Parquet data or as raw files."""
        return self.location(name).exists() or self._has_plain_files(name)

    def size_tasks_for(self, name: str) -> None:
        """Tune the session's partition size and count for a table."""
        size_tasks(self.spark, self.source(name).size(), TASK_BYTES[name])

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, and tune the session's partition settings for it."""
        self.size_tasks_for(name)
        if self._has_plain_files(name):
            return FILE_READERS[name](self._root / name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(name) if self.has(name) else create_empty_table(self.spark, name)
        )

    def observations(self) -> DataFrame:
        """Read the parsed records, replacing non-finite values with null."""
        return with_finite_values(self.read("observations"))

    def history(self) -> DataFrame:
        """Read the series history at both grains, replacing non-finite values with null."""
        return with_finite_values(self.read("series_history"))

    def initial_history(self) -> DataFrame:
        """Return a stateful job's initial state: `history`, or an empty DataFrame if there is none."""
        return with_finite_values(self.read_or_empty("series_history"))

    def catalog(self) -> Catalog:
        """Load the folder's series catalog, falling back to the standard one."""
        return (
            Catalog.from_table(self.read("series_catalog"))
            if self.has("series_catalog")
            else STANDARD_CATALOG
        )

    def header_rules(self) -> tuple[HeaderRule, ...]:
        """Load the folder's header rules, falling back to the standard ones."""
        return (
            header_rules_from_table(self.read("header_rules"))
            if self.has("header_rules")
            else STANDARD_HEADER_RULES
        )

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, str(self.data_dir))

    def _has_plain_files(self, name: str) -> bool:
        return (
            name in FILE_READERS
            and not self.location(name).exists()
            and (self._root / name).exists()
        )
