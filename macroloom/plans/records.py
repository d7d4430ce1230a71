"""Parse and validate raw text records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom import functions
from macroloom.operators import clean
from macroloom.sources.tables import Tables
from macroloom.storage import job_output

RECORD_KEY = ("entity", "run_id", "seq", "series")

# Known source date formats, keyed by name.
DATE_PATTERNS = {"iso": functions.ISO, "dmy_dash": "D-M-YYYY", "dmy_slash": "D/M/YYYY"}


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's date and value according to its notation, and add day and month keys."""
    return _read_typed_records(spark, data_dir).select(
        *RECORD_KEY,
        "obs_date",
        "value",
        functions.month_bucket("obs_date").alias("period"),
        functions.format_period("obs_date", "day").alias("day_key"),
        functions.format_period("obs_date", "month").alias("month_key"),
    )


def drop_incomplete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid records to a typed table, quarantine the rest, and return counts per series."""
    typed_df = _read_typed_records(spark, data_dir).withColumn(
        "reason", clean.incomplete_reason(needs_value=_is_local_notation())
    )
    output = job_output(spark, out_dir, "drop_incomplete")
    with output.staging() as stage, output.new() as version:
        typed_df = stage.save("typed", typed_df)
        valid_df = version.save(
            "records",
            typed_df.filter(F.isnull("reason")).select(
                *RECORD_KEY, "obs_date", "value"
            ),
        )
        invalid_df = typed_df.filter(F.isnotnull("reason")).drop("obs_date", "value")
        version.report("quarantine", invalid_df)

    reason = F.col("reason")
    by_series = clean.union_by_name(
        [valid_df, version.load("quarantine", invalid_df.schema)]
    ).groupBy("entity", "series")
    return by_series.agg(
        F.count("*").alias("n_records"),
        F.count_if(reason == "bad_date").alias("n_bad_date"),
        F.count_if(reason == "bad_value").alias("n_bad_value"),
        F.count_if(reason.isNull()).alias("n_kept"),
        F.count_if(reason.isNull() & F.isnull("value")).alias("n_kept_null"),
    )


def recover_undated_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Mapping[str, str] = DATE_PATTERNS,
) -> DataFrame:
    """Reparse invalid dates with `patterns`, release the recovered records, and quarantine the rest."""
    typed_df = clean.parse_record_fields(
        Tables(spark, data_dir).read("raw_records"), _is_local_notation()
    )
    with job_output(spark, out_dir, "recover_undated_records").new() as version:
        # Deduplicate last so that only the undated records are shuffled.
        outcomes_df = version.save(
            "outcomes",
            clean.recover_dates(
                typed_df, patterns, needs_value=_is_local_notation()
            ).distinct(),
        )
        is_released = F.col("outcome") == "released"
        version.save(
            "records",
            outcomes_df.filter(is_released).select(*RECORD_KEY, "obs_date", "value"),
        )
        quarantine_columns = (
            "notation",
            "date_text",
            "value_text",
            F.col("outcome").alias("reason"),
        )
        version.report(
            "quarantine",
            outcomes_df.filter(~is_released).select(*RECORD_KEY, *quarantine_columns),
        )
    return outcomes_df.select(*RECORD_KEY, "pattern", "obs_date", "value", "outcome")


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_record_fields(
        Tables(spark, data_dir).read("raw_records").distinct(), _is_local_notation()
    )


def _is_local_notation() -> Column:
    return F.col("notation") == "local"
