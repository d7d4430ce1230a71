"""Load landed responses into a typed observation table, in bulk or incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.functions import constant
from macroloom.jobs.parallel import run_in_parallel
from macroloom.operators.clean import conform_schema, drop_null_keys
from macroloom.operators.resample import SERIES_KEY
from macroloom.sources.feeds import (
    catalog_lookup,
    mark_accepted,
    filter_accepted_records,
    with_eligibility,
    with_validity,
)
from macroloom.sources.responses import (
    ALL_PAGES,
    DOWNLOAD_KEY,
    RESPONSE_KEY,
    STANDARD_SHAPES,
    TEXT_RECORDS,
    PaginationConfig,
    ResponseShape,
    arrival_order,
    explode_records,
    first_pages,
    mark_reached_pages,
    is_used,
    later_pages,
    page_is_reached,
    pages_left_out,
    parse_responses,
)
from macroloom.storage import Folder, Slots, Versions, save_bucketed, slots_in_use

OBSERVATION_SCHEMA = (
    "entity string, run_id bigint, source string, series string, "
    "page_offset int, record_no int, obs_date date, value double"
)
QUARANTINE_SCHEMA = (
    "entity string, source string, feed string, run_id bigint, page_offset int, reason string, "
    "status int, record_no int, date_text string, value_text string"
)
LEDGER_SCHEMA = (
    "entity string, source string, feed string, run_id bigint, page_offset int, series string, "
    "fetched_at timestamp_ntz, status int, outcome string, sound boolean, n_records int, "
    f"records {TEXT_RECORDS}, load_no int"
)


@dataclass(frozen=True)
class ObservationStore:
    """A store of three tables that each load appends to: observations, quarantine and ledger.

    The ledger tracks every response seen, which makes loads idempotent. It also retains records that
    could not be loaded, so an out-of-order page is loaded once the preceding pages arrive, and an unknown
    feed is replayed once it is added to the catalog. The observations and ledger are
    hash-bucketed by entity, and a load reads only the ledger buckets that its responses map to.
    """

    versions: Versions
    shapes: Sequence[ResponseShape] = STANDARD_SHAPES
    paging: PaginationConfig = ALL_PAGES

    def load(self, payloads: DataFrame, catalog: Catalog) -> None:
        """Load a batch of responses, updating all three tables atomically.

        The version also reports `pages_left_out`: valid pages currently past their download's pagination cutoff.
        """
        to_compact = self.versions.due_for_merging()
        load_no = self.versions.last() + 1
        replayed = self._revived(catalog)
        runs = payloads.select("entity", "run_id").union(
            replayed.select("entity", "run_id")
        )
        first_run, last_run, slots = (
            runs.agg(F.min("run_id"), F.max("run_id"), slots_in_use()).fillna(0).first()
        )
        ledger = self._ledger_of_runs(first_run, last_run, slots)
        metadata = {
            "first_run": min(
                [first_run, *(self.versions.notes(n)["first_run"] for n in to_compact)]
            ),
            "last_run": max(
                [last_run, *(self.versions.notes(n)["last_run"] for n in to_compact)]
            ),
            "last_known": self._last_known() | dict.fromkeys(catalog.feeds, load_no),
        }

        def compact(name: str, df: DataFrame, schema: str) -> DataFrame:
            return conform_schema(df, schema).union(
                self.versions.load_all(name, schema, to_compact)
            )

        with self.versions.staging() as stage, self.versions.new(
            to_compact, **metadata
        ) as version:
            responses = self._news(payloads, replayed, ledger, catalog, stage)
            new = responses.filter("is_new")
            is_loaded = is_used() & F.isnotnull("series")
            records = explode_records(responses.filter(is_loaded))
            entries = new.withColumns(
                {
                    "records": F.when(~is_loaded, F.col("records")),
                    "load_no": F.lit(load_no),
                }
            )
            valid = drop_null_keys(records)
            rejected = _build_quarantine_rows(new.filter(F.isnull("load_no")), records)
            run_in_parallel(
                version.spark,
                lambda: save_bucketed(
                    version,
                    "observations",
                    compact("observations", valid, OBSERVATION_SCHEMA),
                ),
                lambda: version.report(
                    "quarantine", compact("quarantine", rejected, QUARANTINE_SCHEMA)
                ),
                lambda: save_bucketed(
                    version, "ledger", compact("ledger", entries, LEDGER_SCHEMA)
                ),
                lambda: version.report("pages_left_out", pages_left_out(new)),
            )

    def observations(self, slots: Slots = None) -> DataFrame:
        """Return all dated records loaded so far, optionally reading only the buckets for `slots`."""
        return self.versions.load_all("observations", OBSERVATION_SCHEMA, slots=slots)

    def quarantine(self) -> DataFrame:
        """Return the responses and records rejected at ingestion, each with a `reason`."""
        return self.versions.load_all("quarantine", QUARANTINE_SCHEMA)

    def pages_left_out(self) -> DataFrame:
        """Return the valid pages that are still past their download's pagination cutoff."""
        return pages_left_out(mark_reached_pages(self._ledger(), self.paging))

    def series_loaded_after(self, load_no: int) -> DataFrame:
        """Return the distinct `entity` and `series` keys of responses loaded after `load_no`."""
        entries = self._ledger(
            [number for number in self.versions.live() if number > load_no]
        )
        return entries.filter(F.col("load_no") > load_no).select(*SERIES_KEY).distinct()

    def counted_records(
        self, series: DataFrame | None = None, slots: Slots = None
    ) -> DataFrame:
        """Return the records for a refresh: those that pass failover and date range checks, given all responses so far.

        Pass `series`, a DataFrame of entity and series keys, to filter the result, and its `slots` to prune buckets.
        """

        def filter_series(df: DataFrame) -> DataFrame:
            return (
                df if series is None else df.join(series, list(SERIES_KEY), "left_semi")
            )

        ledger = filter_series(self._ledger(slots=slots))
        # A fallback can be accepted despite its status, but the observation table holds only successful responses.
        fallback_records = explode_records(
            ledger.filter((F.col("source") == "fallback") & (F.col("outcome") != "ok"))
        )
        records = filter_series(self.observations(slots)).unionByName(
            conform_schema(fallback_records, OBSERVATION_SCHEMA)
        )
        join_keys = ["entity", "run_id", "source", "series", "page_offset"]
        accepted = (
            mark_accepted(with_eligibility(ledger), self.paging)
            .filter("counts")
            .select(*join_keys, "fetched_at")
        )
        return filter_accepted_records(records.join(accepted, join_keys)).withColumn(
            "seq", arrival_order()
        )

    def _last_known(self) -> dict[str, int]:
        """Map each paginated feed ever cataloged to the last load whose catalog included it."""
        return self.versions.last_notes().get("last_known", {})

    def _ledger(
        self, numbers: Sequence[int] | None = None, slots: Slots = None
    ) -> DataFrame:
        """Return one ledger row per response, dropping unknown-feed rows superseded by a later replay."""
        known_later = F.zeroifnull(
            constant(self._last_known(), "map<string, int>")[F.col("feed")]
        ) > F.col("load_no")
        entries = self.versions.load_all("ledger", LEDGER_SCHEMA, numbers, slots)
        return entries.filter(F.isnotnull("series") | ~known_later)

    def _newly_known(self, catalog: Catalog) -> list[str]:
        """Return the feeds added to the catalog since the last load."""
        last_known = self._last_known()
        last_load_no = self.versions.last()
        return [feed for feed in catalog.feeds if last_known.get(feed) != last_load_no]

    def _is_revived(self, catalog: Catalog) -> Column:
        return F.isnull("series") & F.col("feed").isin(self._newly_known(catalog))

    def _revived(self, catalog: Catalog) -> DataFrame:
        """Return the stored responses to replay for newly cataloged feeds. Only these need a full ledger scan."""
        ledger = self._ledger(
            self.versions.live() if self._newly_known(catalog) else []
        )
        return catalog_lookup(ledger.filter(self._is_revived(catalog)), catalog)

    def _ledger_of_runs(self, first_run: int, last_run: int, slots: Slots) -> DataFrame:
        """Read the ledger for a range of runs. Run IDs increase over time, so most versions can be skipped."""
        loads = {number: self.versions.notes(number) for number in self.versions.live()}
        numbers = [
            n
            for n, load in loads.items()
            if load["first_run"] <= last_run and first_run <= load["last_run"]
        ]
        return self._ledger(numbers, slots).filter(
            F.col("run_id").between(first_run, last_run)
        )

    def _news(
        self,
        payloads: DataFrame,
        replayed: DataFrame,
        ledger: DataFrame,
        catalog: Catalog,
        stage: Folder,
    ) -> DataFrame:
        """Stage and return the responses not yet loaded, plus previously seen pages that they make reachable."""
        parsed = parse_responses(
            payloads.join(ledger, list(RESPONSE_KEY), "left_anti"), self.shapes
        )
        entries = conform_schema(
            with_validity(catalog_lookup(parsed, catalog)), LEDGER_SCHEMA
        )
        unseen = stage.save("unseen", entries.unionByName(replayed)).withColumn(
            "is_new", F.lit(True)
        )

        downloads = unseen.select(*DOWNLOAD_KEY).distinct()
        existing = ledger.filter(~self._is_revived(catalog)).join(
            downloads, list(DOWNLOAD_KEY), "left_semi"
        )
        pages = later_pages(
            unseen.unionByName(existing.withColumn("is_new", F.lit(False))),
            reached=page_is_reached(self.paging),
            was_reached=page_is_reached(self.paging, landed=F.isnotnull("load_no")),
        )
        is_pending = F.col("is_new") | (F.col("reached") & ~F.col("was_reached"))
        return first_pages(unseen).unionByName(
            stage.save("later_pages", pages.filter(is_pending).drop("was_reached"))
        )


def summarise_deliveries(observations: DataFrame) -> DataFrame:
    """Aggregate counts, date ranges and value ranges per entity, run, source and series."""
    return observations.groupBy("entity", "run_id", "source", "series").agg(
        F.count("*").alias("n_records"),
        F.count("value").alias("n_values"),
        F.count_distinct("page_offset").alias("n_pages"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _build_quarantine_rows(responses: DataFrame, records: DataFrame) -> DataFrame:
    reason = F.when(F.col("outcome") != "ok", F.col("outcome")).when(
        F.isnull("series"), "unknown_feed"
    )
    rejected = responses.withColumn("reason", reason).filter(F.isnotnull("reason"))
    undated = records.filter(F.isnull("obs_date")).withColumn(
        "reason", F.lit("bad_date")
    )
    return conform_schema(rejected, QUARANTINE_SCHEMA).union(
        conform_schema(undated, QUARANTINE_SCHEMA)
    )
