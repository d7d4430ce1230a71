"""Apply individual cleaning steps to whole tables to inspect their effect on real data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom import functions
from macroloom.analytics.inflation import real_dollar_values
from macroloom.catalog import CPI_RULES
from macroloom.operators import clean, prices, sheets, windows
from macroloom.operators.history import STATE_SCHEMA
from macroloom.operators.panels import RETENTION, forward_fill_months
from macroloom.operators.resample import SERIES_KEY, with_month
from macroloom.sources.tables import Tables


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in ISO-notation records with its row count and parsed date."""
    return _parse_distinct_values(
        Tables(spark, data_dir), "iso", "date_text", functions.parse_date
    )


def parse_date_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct day-first date string with its row count and parsed date."""
    return _parse_distinct_values(
        Tables(spark, data_dir), "local", "date_text", functions.parse_date_dmy
    )


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value string in ISO-notation records with its row count and parsed number."""
    return _parse_distinct_values(
        Tables(spark, data_dir), "iso", "value_text", functions.coerce_number
    )


def parse_locale_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct decimal-comma value string with its row count and parsed number."""
    return _parse_distinct_values(
        Tables(spark, data_dir), "local", "value_text", functions.parse_locale_number
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finite, null and non-finite observations per series. NaN and infinity are normalized to null."""
    by_series = Tables(spark, data_dir).read("observations").groupBy(*SERIES_KEY)
    n_finite = F.count(functions.nan_to_null("value"))
    return by_series.agg(
        n_finite.alias("n_finite"),
        F.count_if(F.isnull("value")).alias("n_null"),
        (F.count("value") - n_finite).alias("n_not_finite"),
    )


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per entity and month."""
    by_month = with_month(Tables(spark, data_dir).observations()).groupBy(
        "entity", "period"
    )
    return by_month.agg(F.count("*").alias("n_rows"))


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's stored periods with the formatted period keys used in documents."""
    periods = (
        Tables(spark, data_dir).history().select("entity", "grain", "period").distinct()
    )
    key_by_grain = {
        grain: functions.format_period("period", grain) for grain in RETENTION
    }
    return periods.withColumn("period_key", functions.lookup("grain", key_by_grain))


def year_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month with a value in each stored CPI sheet."""
    year_rows = sheets.extract_sheet_rows(
        Tables(spark, data_dir).read("sheet_cells"),
        "cpi",
        CPI_RULES,
        accepted_only=False,
    )
    by_sheet = sheets.unpivot_months(year_rows, ["sheet_id", "entity"]).groupBy(
        "sheet_id", "entity"
    )
    return by_sheet.agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def match_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored header with every target it matches, to expose overly broad rules."""
    tables = Tables(spark, data_dir)
    headers = tables.read("sheet_cells").filter(
        (F.col("layout") != "cpi") & (F.col("row_no") == sheets.header_row())
    )
    targets = F.array_distinct(sheets.matching_targets(tables.header_rules()))
    distinct_headers = headers.select("layout", "cell_text").distinct()
    return distinct_headers.select(
        "layout",
        F.col("cell_text").alias("header"),
        F.explode_outer(targets).alias("target"),
    )


def deflate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily dollar amounts to the latest price level, forward-filling months with no CPI value."""
    tables = Tables(spark, data_dir)
    return real_dollar_values(tables.observations(), tables.history(), tables.catalog())


def keep_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled monetary series in nominal terms, using the panel's column names."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    monetary_series = [*catalog.deflated_by("local"), *catalog.deflated_by("us")]
    return prices.keep_nominal(
        forward_fill_months(tables.history(), monetary_series), monetary_series
    ).drop(*monetary_series)


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ingestion metadata from observations and rename the columns to match the history table."""
    column_mapping = {
        "entity": "entity",
        "series": "series",
        "obs_date": "period",
        "value": "value",
    }
    return clean.select_rename(Tables(spark, data_dir).observations(), column_mapping)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a null date. A null value is allowed."""
    return clean.drop_null_keys(Tables(spark, data_dir).observations())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial refresh state by conforming stored history, if any, to the state schema."""
    return clean.conform_schema(Tables(spark, data_dir).initial_history(), STATE_SCHEMA)


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort stored history by entity and period."""
    return windows.sort_by_period(Tables(spark, data_dir).history())


def _parse_distinct_values(
    tables: Tables, notation: str, text: str, parser: Callable[[str], Column]
) -> DataFrame:
    records = tables.read("raw_records").filter(F.col("notation") == notation)
    return (
        records.groupBy(text)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("reading", parser(text))
    )
