"""Full rebuild job: generate new documents from landed responses, workbooks and the last published documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.analytics import downloads
from macroloom.catalog import (
    LOWER_BAND,
    UPPER_BAND,
    US_PRICE_LEVEL,
    Catalog,
    HeaderRule,
)
from macroloom.jobs.parallel import run_in_parallel
from macroloom.jobs.publish import Publication
from macroloom.operators.clean import union_by_name
from macroloom.operators.history import CELL_KEY, to_state_schema, with_cell_keys
from macroloom.operators.resample import (
    last_ordered_value,
    last_valid,
    ordered_value_struct,
)
from macroloom.operators.sheets import get_layout_measures
from macroloom.sources import feeds, snapshots, workbooks
from macroloom.sources.responses import (
    ALL_PAGES,
    DOWNLOAD_KEY,
    RESPONSE_KEY,
    PaginationConfig,
    explode_records,
    pages_left_out,
    parse_responses,
    reached_pages,
)
from macroloom.sources.tables import Tables
from macroloom.storage import Folder

# A cell takes its value from the latest run or file. Imported and carried-forward cells have nulls in those columns,
# so they are used only when the source data has no value, ranked by `trust`.
PRECEDENCE = ("run_id", *workbooks.NEWEST_FILE_ORDER, "trust")
CARRIED_IMPORT, DOCUMENT, CARRIED_OBSERVATION, NEWER_DOCUMENT = range(4)


@dataclass(frozen=True)
class Deliveries:
    """Source data, decoded once and aggregated to one row per cell for each download or file."""

    files: DataFrame
    rules: Sequence[HeaderRule]
    paging: PaginationConfig
    responses: DataFrame
    feed_cells: DataFrame
    sheets: DataFrame
    file_cells: DataFrame

    @classmethod
    def load(
        cls, tables: Tables, catalog: Catalog, paging: PaginationConfig, stage: Folder
    ) -> "Deliveries":
        """Load the responses and workbooks into `stage`. Missing tables are treated as empty."""
        files = tables.read_or_empty("workbooks")
        rules = tables.header_rules()

        def load_feeds() -> tuple[DataFrame, DataFrame]:
            parsed = feeds.catalog_lookup(
                parse_responses(tables.read_or_empty("payloads")), catalog
            )
            responses = stage.save(
                "responses", feeds.with_eligibility(feeds.with_validity(parsed))
            )
            cells = stage.save(
                "feed_cells", _feed_cells(reached_pages(responses, paging), catalog)
            )
            return feeds.mark_accepted(responses, paging), cells

        def load_files() -> tuple[DataFrame, DataFrame]:
            sheets = stage.save(
                "sheets",
                workbooks.decode_workbooks(workbooks.select_input_files(files)),
            )
            return sheets, stage.save("file_cells", _file_cells(sheets, rules, catalog))

        feed_dfs, file_dfs = run_in_parallel(tables.spark, load_feeds, load_files)
        return cls(files, rules, paging, *feed_dfs, *file_dfs)

    def source_report(self) -> DataFrame:
        """Return one row per download or workbook, with its outcome and date range."""
        feed_report = downloads.build_feed_report(
            self.responses, self.feed_cells, self.paging
        )
        return feed_report.unionByName(
            downloads.build_file_report(self.files, self.file_cells)
        )

    def problems(self) -> dict[str, DataFrame]:
        """Return the unusable responses, files and sheet rows, keyed by report name."""
        failed = self.responses.filter(
            F.col("outcome").isin("no_answer", "http_error", "unreadable")
        )
        return {
            "failed_requests": failed.select(*RESPONSE_KEY, "status", "outcome"),
            "pages_left_out": pages_left_out(self.responses),
            "rejected_files": workbooks.rejected_files(self.sheets, self.rules),
            "undated_rows": workbooks.undated_rows(self.sheets, self.rules),
        }


def rebuild(
    tables: Tables,
    output: Publication,
    paging: PaginationConfig = ALL_PAGES,
    carry_forward: bool = False,
) -> Folder:
    """Commit and return a new version with all entities, a `source_report` and data quality reports.

    If a source failed, its series fall back to the entity's latest document, so the same input tables always
    produce the same documents. With `carry_forward`, the existing state in `output` is merged in as well. Its observed
    cells take precedence over a document, unless that document was saved after all previously imported ones.
    """
    catalog, spark = tables.catalog(), tables.spark
    documents = snapshots.get_latest_documents(tables.read_or_empty("snapshot_docs"))
    imported_until = F.lit(output.progress().get("imported_until")).cast(
        "timestamp_ntz"
    )

    with output.versions.staging() as stage:
        deliveries, sections, max_saved_at = run_in_parallel(
            spark,
            lambda: Deliveries.load(tables, catalog, paging, stage),
            lambda: stage.save("sections", snapshots.parse_sections(documents)),
            lambda: tables.read_or_empty("snapshot_docs")
            .agg(F.max("saved_at").cast("string"))
            .first()[0],
        )
        priority = F.when(F.col("saved_at") > imported_until, NEWER_DOCUMENT).otherwise(
            DOCUMENT
        )
        imported = snapshots.import_snapshot(
            sections.withColumn("trust", priority), catalog, ["trust"]
        )
        candidates = [
            union_by_name(
                [deliveries.feed_cells, deliveries.file_cells, imported]
            ).withColumn("winner", ordered_value_struct())
        ]
        if carry_forward and output.versions.last():
            priority = F.when(F.isnull("obs_date"), CARRIED_IMPORT).otherwise(
                CARRIED_OBSERVATION
            )
            candidates.append(
                output.history().select(
                    *CELL_KEY,
                    ordered_value_struct().alias("winner"),
                    priority.alias("trust")
                )
            )

        history = to_state_schema(
            last_valid(union_by_name(candidates), CELL_KEY, ["winner"], PRECEDENCE)
        )
        reports = deliveries.problems() | {
            "unreadable_sections": snapshots.unreadable_sections(sections),
            "source_report": deliveries.source_report(),
        }
        return output.publish(
            history, catalog, reports=reports, imported_until=max_saved_at
        )


def _feed_cells(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate feed records to cells. A month uses the latest-dated value for quotes, otherwise the last to arrive."""
    records = feeds.filter_accepted_records(
        explode_records(responses.filter("eligible"))
    )
    rank = F.when(F.col("source").isin("primary", "fallback"), _date_rank()).otherwise(
        F.col("seq")
    )
    return _reduce_to_cells(records.withColumn("rank", rank), catalog, DOWNLOAD_KEY)


def _file_cells(
    sheets: DataFrame, rules: Sequence[HeaderRule], catalog: Catalog
) -> DataFrame:
    keys = [*workbooks.FILE_KEY, "obs_date", "seq", "rank"]
    indices = workbooks.real_fx_indices(sheets, rules).withColumns(
        dict.fromkeys(["seq", "rank"], F.col("row_no"))
    )
    bands = (
        workbooks.fx_bands(sheets, rules)
        .withColumn("seq", F.lit(0))
        .withColumn("rank", _date_rank())
    )
    price_levels = workbooks.extract_monthly_cpi(sheets).withColumnRenamed(
        "period", "obs_date"
    )
    record_dfs = [
        indices.unpivot(keys, get_layout_measures("real_fx", rules), "series", "value"),
        bands.unpivot(keys, [LOWER_BAND, UPPER_BAND], "series", "value"),
        price_levels.withColumns({"series": F.lit(US_PRICE_LEVEL), "rank": F.lit(0)}),
    ]
    records = union_by_name(record_dfs).withColumn("run_id", F.lit(None).cast("long"))
    return _reduce_to_cells(records, catalog, [*workbooks.FILE_KEY, "run_id"])


def _date_rank() -> Column:
    """Rank a month's records within one response or sheet by date, then by position."""
    return F.shiftleft(F.dayofmonth("obs_date").cast("long"), 32) + F.col("seq")


def _reduce_to_cells(
    records: DataFrame, catalog: Catalog, keys: Sequence[str]
) -> DataFrame:
    """Select the highest-`rank` record per cell without sorting. `days` is a bitmask of observed days of the month."""
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("obs_date") - 1)
    cells = (
        with_cell_keys(records, catalog)
        .groupBy(*keys, "grain", "series", "period")
        .agg(
            last_ordered_value(F.col("rank")).alias("close"),
            F.bit_or(day_bit).alias("days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    return cells.select("*", "close.obs_date", "close.seq", "close.value").drop("close")
