"""Strict JSON parsing that rejects partially valid input.

`parse_json_as` parses text that exactly matches the expected schema. `parse_json` parses any JSON into a
variant, from which `json_at` extracts typed values. This distinguishes malformed JSON from a schema mismatch,
and one mistyped element does not invalidate its array.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from macroloom.functions.expressions import ColumnLike, let
from macroloom.functions.numbers import coerce_number

# Spark stops parsing after the first JSON value. Wrapping the text and appending a sentinel detects
# trailing content.
END_SENTINEL = "end of text"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Make `parse_json` keep the last value of a duplicate key, like `parse_json_as`. This requires a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_json_as(text: ColumnLike, schema: str) -> Column:
    """Parse text directly into `schema`, returning null unless all of it is valid and matches the schema.

    This is twice as fast as parsing via a variant, so it is worth trying first.
    """
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f'],"mark":"{END_SENTINEL}"}}'))
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    return let(
        F.from_json(
            wrapped, f"items array<{schema}>, mark string, misfit string", options
        ),
        lambda parsed: F.when(
            (parsed.mark == END_SENTINEL)
            & parsed.misfit.isNull()
            & (F.size(parsed.items) == 1),
            parsed.items[0],
        ),
    )


def parse_json(text: ColumnLike, allow_nan: bool = False) -> Column:
    """Parse text into a variant for use with `json_at`, returning null unless all of it is one valid JSON value.

    `allow_nan` also accepts the unquoted `NaN` and `Infinity` that Python's JSON encoder emits.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]'))
    options = STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": str(allow_nan).lower()}
    return let(
        F.from_json(wrapped, "variant", options),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == END_SENTINEL, parsed
        ),
    )


def json_at(parsed: ColumnLike, path: str, schema: str) -> Column:
    """Extract a path such as `$.a[0]` from a `parse_json` result. Values that do not match `schema` become null."""
    return F.try_variant_get(parsed, "$[0]" + path.removeprefix("$"), schema)


def json_numbers(array: Column) -> Column:
    """Convert a variant array to doubles, which may be NaN or infinite. Return null if it is not an array.

    Quoted numbers are parsed and other non-numeric elements become null. Only arrays with such elements
    fall back to string parsing.
    """
    text = F.to_json(array)
    coerced = F.transform(
        F.from_json(text, "array<string>"), lambda element: coerce_number(element)
    )
    return F.coalesce(F.from_json(text, "array<double>"), coerced)
