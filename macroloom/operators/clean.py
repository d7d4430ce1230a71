"""Projections and filters that normalize rows from different sources to a common schema."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroloom.functions import (
    coerce_number,
    fitting_pattern,
    lookup,
    parse_any_date,
    parse_date,
    parse_date_dmy,
    parse_locale_number,
    trimmed,
)

# Earliest date requested from each source. Unlisted sources return their full history.
REQUEST_START_DATES = {
    "fallback": datetime.date(2004, 1, 1),
    "envelope": datetime.date(2000, 1, 1),
}


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`."""
    return df.select(*(F.col(old).alias(new) for old, new in mapping.items()))


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_columns = set(df.columns)
    exprs = (
        f"`{field.name}`" if field.name in existing_columns else "NULL"
        for field in fields
    )
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(exprs, fields)
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_keys(df: DataFrame, key: str = "obs_date") -> DataFrame:
    """Drop rows where `key` is null. Dated rows with a null value are kept, since they still define a period."""
    return df.filter(F.col(key).isNotNull())


def parse_record_fields(records: DataFrame, is_local_format: Column) -> DataFrame:
    """Parse `date_text` and `value_text` into `obs_date` and `value`.

    Rows in the local format use day-first dates and decimal commas; all others use ISO format.
    """
    return records.withColumns(
        {
            "obs_date": F.when(is_local_format, parse_date_dmy("date_text")).otherwise(
                parse_date("date_text")
            ),
            "value": F.when(
                is_local_format, parse_locale_number("value_text")
            ).otherwise(coerce_number("value_text")),
        }
    )


def incomplete_reason(needs_value: Column) -> Column:
    """Return a parsed record's rejection reason (`bad_date` or `bad_value`), or null if it is valid."""
    return F.when(F.isnull("obs_date"), "bad_date").when(
        needs_value & F.isnull("value"), "bad_value"
    )


def drop_incomplete(records: DataFrame, needs_value: Column) -> DataFrame:
    """Drop parsed records with a null date, or with a null value where `needs_value` is true."""
    return records.filter(incomplete_reason(needs_value).isNull())


def recover_dates(
    records: DataFrame, patterns: Mapping[str, str], needs_value: Column
) -> DataFrame:
    """Return the records with a null date, reparsed with the first match in `patterns`, whose name is stored in `pattern`.

    `outcome` is `no_date` (null or blank text), `bad_date`, `bad_value` (where `needs_value` is true) or `released`.
    """
    text = F.col("date_text")
    date_columns = {
        "pattern": fitting_pattern(text, patterns),
        "obs_date": parse_any_date(text, patterns.values()),
    }
    is_blank = F.coalesce(trimmed(text), F.lit("")) == ""
    outcome = F.coalesce(
        F.when(is_blank, "no_date"), incomplete_reason(needs_value), F.lit("released")
    )
    return (
        records.filter(F.isnull("obs_date"))
        .withColumns(date_columns)
        .withColumn("outcome", outcome)
    )


def filter_date_range(
    df: DataFrame,
    as_of: Column,
    start_dates: Mapping[str, datetime.date] = REQUEST_START_DATES,
) -> DataFrame:
    """Drop null dates, and limit sources in `start_dates` to their start date through the `as_of` date, inclusive."""
    start_date = lookup("source", start_dates)
    return drop_null_keys(df).filter(
        start_date.isNull() | F.col("obs_date").between(start_date, as_of.cast("date"))
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters reuse their results.

    Catalyst pushes a filter below a plain projection by inlining the projected expression,
    which would reparse a document for every predicate on it. A generator blocks this pushdown.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(computed)))
