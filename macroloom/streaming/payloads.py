"""Streaming jobs that maintain tables from raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macroloom.catalog import Catalog
from macroloom.jobs.incremental import refresh_from_stores
from macroloom.jobs.ingest import ObservationStore
from macroloom.jobs.publish import Publication
from macroloom.sources.responses import ALL_PAGES, RESPONSE_KEY, PaginationConfig
from macroloom.storage import UpsertTable, Versions
from macroloom.streaming.runtime import StreamOptions, start

RESPONSES = "responses"


def start_ingest(
    payloads: DataFrame,
    output: Versions,
    catalog: Catalog,
    paging: PaginationConfig = ALL_PAGES,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Load each batch into the `ObservationStore` at `output`, whose ledger filters out replays and duplicates."""
    store = ObservationStore(output, paging=paging)
    return start(
        payloads,
        output,
        lambda batch_df, _batch_id: store.load(batch_df, catalog),
        options.without_state(),
    )


def response_store(
    output: Versions, paging: PaginationConfig = ALL_PAGES
) -> ObservationStore:
    """Return the store `start_refresh_from_responses` uses for records, quarantined data and skipped pages."""
    return ObservationStore(Versions(output.root / RESPONSES), paging=paging)


def start_refresh_from_responses(
    payloads: DataFrame,
    output: Versions,
    catalog: Catalog,
    initial_history: DataFrame,
    paging: PaginationConfig = ALL_PAGES,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Load each batch and republish the affected entities."""
    store = response_store(output, paging)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.load(batch_df, catalog)
        refresh_from_stores(
            Publication(output), {RESPONSES: store}, catalog, initial_history
        )

    return start(payloads, output, process_batch, options.without_state())


def feed_health_table(output: Versions) -> UpsertTable:
    """Return the table of response and failure counts per day and feed, across all entities."""
    return UpsertTable(output, ["fetch_date", "source", "feed"])


def start_feed_health(
    payloads: DataFrame, output: Versions, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `feed_health_table`, counting duplicate responses only once.

    State holds the timestamps of the first and last batch containing each response. Unlike
    `dropDuplicates`, this aggregation combines duplicates map-side, before the shuffle.
    """
    table = feed_health_table(output)
    by_response = payloads.withColumn("batch_time", F.current_timestamp()).groupBy(
        *RESPONSE_KEY, "fetched_at", "status"
    )
    responses = by_response.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_add_response_counts(table, batch_df.filter("is_new")), batch_id)

    return start(responses, output, process_batch, options)


def _add_response_counts(table: UpsertTable, responses: DataFrame) -> DataFrame:
    """Return the table's counts with `responses` added. Size is bounded by the number of days and feeds."""
    status = F.col("status")
    conditions = {
        "n_responses": F.lit(True),
        "n_no_answer": status.isNull(),
        "n_http_error": status != 200,
    }
    by_day = responses.withColumn(
        "fetch_date", F.col("fetched_at").cast("date")
    ).groupBy(*table.keys)
    counts_df = by_day.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    if table.versions.last():
        combined_df = counts_df.unionByName(table.read().drop("failure_share"))
        counts_df = combined_df.groupBy(*table.keys).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
    return counts_df.withColumn(
        "failure_share",
        (F.col("n_no_answer") + F.col("n_http_error")) / F.col("n_responses"),
    )
