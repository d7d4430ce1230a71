"""Resolve "304 Not Modified" records in a web archive to their original content.

An as-of join finds the latest earlier full response for the same canonical URL. If their cache validators match,
the revisit inherits that response's payload, and its headers as updated by the 304 (RFC 9111, section 4.3.4).
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.scratch import keep, store
from macroloom.llm.warc import canonicalize_url, header, http_status
from macroloom.operators.skew import join_summary
from macroloom.storage import staging

log = logging.getLogger(__name__)

# Headers that a 304 may update (RFC 9110, section 15.4.5). Excludes headers that describe the stored payload.
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

RESOLVED = "resolved"
MICROS_PER_HOUR = 3_600_000_000


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of `read_warc`, including responses with status 304.

    The columns are `record_id`, `url` (canonical), `date`, `outcome`, the matched `response_id` and `response_date`,
    and, for resolved revisits, the merged `http_headers` and the `payload`. A full response has status 200 and is not
    truncated. The outcome is one of:

    - `resolved`: the ETags match, or either record has no ETag and the Last-Modified dates match;
    - `validator_mismatch`: the validators differ, so the archive missed a change. Older responses are not tried;
    - `no_validator`: the two records have no validator header in common;
    - `no_earlier_response`: no full response has a strictly earlier timestamp;
    - `invalid`: the revisit's URL or date is missing or cannot be parsed.

    Ties between responses with the same timestamp are broken by the greatest record id. Duplicate revisits produce
    duplicate rows, while duplicate responses count once. Null headers are treated as empty, and payloads are passed
    through unchanged, whether null, empty or large. Other columns are ignored, and empty input gives empty output.
    Rows without WARC headers, such as those from damaged files, are counted and logged in a warning.
    """
    with staging(records.sparkSession) as folder:
        captures = store(folder, "captures", _parse_captures(records))
        if n_unreadable := captures.filter("is_unread").count():
            log.warning(
                "%d files are damaged or records have no headers; see `damaged_files`",
                n_unreadable,
            )
        validated = keep(
            "revisits",
            _validate_matches(
                captures, _latest_response_as_of(captures), permitted_headers
            ),
        )

    # The steps above exclude payloads. Only referenced payloads are shuffled a second time, to fan out to revisits.
    payloads = records.select(_header_digest().alias("source"), "payload").join(
        validated, "source", "left_semi"
    )
    payloads = keep(
        "payloads", payloads.groupBy("source").agg(F.max("payload").alias("payload"))
    )
    # Avoid a broadcast join: payloads can be far larger in memory than on disk.
    return join_summary(validated, payloads.hint("merge"), "source", "left").drop(
        "source"
    )


def _header_digest() -> Column:
    return F.unhex(F.sha2(F.concat_ws("\r\n\r\n", "warc_headers", "http_headers"), 256))


def _parse_captures(records: DataFrame) -> DataFrame:
    def get_warc_header(name: str) -> Column:
        return header("warc_headers", f"WARC-{name}")

    record_type = F.lower(get_warc_header("Type"))
    status = http_status()
    is_not_modified = get_warc_header("Profile").contains(
        "/revisit/server-not-modified"
    ) | (status == 304)
    return records.select(
        _header_digest().alias("digest"),
        get_warc_header("Record-ID").alias("record_id"),
        canonicalize_url(get_warc_header("Target-URI")).alias("url"),
        F.unix_micros(F.try_to_timestamp(get_warc_header("Date"))).alias("time"),
        (
            (record_type == "response")
            & (status == 200)
            & get_warc_header("Truncated").isNull()
        ).alias("is_full"),
        (record_type.isin("revisit", "response") & is_not_modified).alias("is_revisit"),
        F.isnull("warc_headers").alias("is_unread"),
        "http_headers",
    )


def _latest_response_as_of(captures: DataFrame) -> DataFrame:
    """Return (url, time, response), where `response` is the digest of the URL's latest full response before `time`.

    Captures are partitioned by URL and hour to spread a hot URL across tasks. A timestamp with no earlier response in
    its hour falls back to the latest one from previous hours, found by a window over one row per hour.
    """
    response = F.when(F.col("is_full"), F.struct("time", "record_id", "digest"))
    valid_captures = captures.filter("is_full or is_revisit").dropna(
        subset=["url", "time"]
    )
    by_timestamp = valid_captures.groupBy(
        "url", F.expr(f"time div {MICROS_PER_HOUR}").alias("hour"), "time"
    ).agg(F.max(response).alias("own"))

    def get_previous_digest(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("own", ignorenulls=True).over(window)["digest"]

    by_hour = by_timestamp.groupBy("url", "hour").agg(F.max("own").alias("own"))
    before_hour = by_hour.select(
        "url", "hour", get_previous_digest("hour", "url").alias("carried")
    )
    within_hour = by_timestamp.select(
        "url",
        "hour",
        "time",
        get_previous_digest("time", "url", "hour").alias("inside"),
    )
    joined = within_hour.join(before_hour, ["url", "hour"])
    return joined.select(
        "url", "time", F.coalesce("inside", "carried").alias("response")
    )


def _validate_matches(
    captures: DataFrame, matches: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    responses = captures.filter("is_full").select(
        F.col("digest").alias("response"),
        F.col("record_id").alias("response_id"),
        F.timestamp_micros("time").alias("response_date"),
        F.col("http_headers").alias("stored_headers"),
    )
    revisits = captures.filter("is_revisit").join(matches, ["url", "time"], "left")
    matched = join_summary(revisits, responses.distinct(), "response", "left")
    outcome = (
        F.when(F.col("url").isNull() | F.col("time").isNull(), "invalid")
        .when(F.col("response").isNull(), "no_earlier_response")
        .when(F.col("agree"), RESOLVED)
        .when(~F.col("agree"), "validator_mismatch")
        .otherwise("no_validator")
    )
    return matched.withColumn(
        "agree", _validators_match("stored_headers", "http_headers")
    ).select(
        "record_id",
        "url",
        F.timestamp_micros("time").alias("date"),
        outcome.alias("outcome"),
        "response_id",
        "response_date",
        F.when(
            F.col("agree"),
            _merge_headers("stored_headers", "http_headers", permitted_headers),
        ).alias("http_headers"),
        F.when(F.col("agree"), F.col("response")).alias("source"),
    )


def _validators_match(stored_col: str, revisit_col: str) -> Column:
    """Return whether the validators match, or null if there are none to compare.

    A weak ETag on the revisit also matches a strong stored ETag with the same value.
    """
    stored_etag = header(stored_col, "ETag")
    revisit_etag = header(revisit_col, "ETag")
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == F.concat(F.lit("W/"), stored_etag)
    )
    return F.coalesce(
        etags_match,
        header(stored_col, "Last-Modified") == header(revisit_col, "Last-Modified"),
    )


def _merge_headers(
    stored_col: str, revisit_col: str, permitted_headers: Sequence[str]
) -> Column:
    """Return the stored status line and headers, with permitted revisit headers replacing all of the same name."""

    def split_fields(headers_col: str) -> Column:
        return F.array_remove(F.split(headers_col, r"\r?\n(?![ \t])"), "")

    def get_name(field: Column) -> Column:
        return F.lower(F.substring_index(field, ":", 1))

    updates = F.filter(
        split_fields(revisit_col),
        lambda field: get_name(field).isin(
            [name.lower() for name in permitted_headers]
        ),
    )
    updated_names = F.transform(updates, get_name)
    unchanged = F.aggregate(
        updated_names,
        split_fields(stored_col),
        lambda acc, name: F.filter(acc, lambda field: get_name(field) != name),
    )
    return F.array_join(F.concat(unchanged, updates), "\r\n")
