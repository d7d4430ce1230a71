"""Parse spreadsheet cells into typed rows.

Each cell is a row with `sheet_id`, `entity`, `layout`, `row_no`, `col_no` and `cell_text`. Headers are
read from the data, so column names and order can vary between sheets.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import (
    DATE_FIELD,
    LOWER_BAND,
    UPPER_BAND,
    US_PRICE_LEVEL,
    YEAR_FIELD,
    HeaderRule,
)
from macroloom.functions import (
    ISO,
    MONTH_NAMES,
    coerce_number,
    constant,
    lookup,
    match_label,
    parse_any_date,
    year_month_to_date,
)
from macroloom.operators.align import align_outer


@dataclass(frozen=True)
class Layout:
    """A sheet layout: its header row number and required columns."""

    header_row: int
    required: tuple[str, ...]


SHEET_KEY = ("sheet_id", "entity")
LAYOUTS = {
    "real_fx": Layout(header_row=2, required=(DATE_FIELD,)),
    "bands": Layout(header_row=7, required=(DATE_FIELD, LOWER_BAND, UPPER_BAND)),
    "cpi": Layout(header_row=12, required=(YEAR_FIELD, "Jan")),
}


def header_row() -> Column:
    """Return the header row number for a cell's sheet layout."""
    return lookup(
        "layout", {name: layout.header_row for name, layout in LAYOUTS.items()}
    )


def get_layout_measures(layout: str, rules: Sequence[HeaderRule]) -> list[str]:
    """Return the distinct target column names in a layout's rules, excluding the date column."""
    targets = (rule.target for rule in rules if rule.layout == layout)
    return [target for target in dict.fromkeys(targets) if target != DATE_FIELD]


def matching_targets(rules: Sequence[HeaderRule]) -> Column:
    """Return the targets of all rules that match a cell, in rule order."""
    rules_array = constant(
        [asdict(rule) for rule in rules],
        "array<struct<layout: string, match_mode: string, pattern: string, target: string>>",
    )
    modes = sorted({rule.match_mode for rule in rules})

    def matches(rule: Column) -> Column:
        match_by_mode = {
            mode: match_label("cell_text", rule.pattern, mode) for mode in modes
        }
        return (rule.layout == F.col("layout")) & lookup(rule.match_mode, match_by_mode)

    return F.filter(rules_array, matches).target


def map_headers(cells: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return one row per header cell, with the `target` of the first matching rule, if any.

    If several columns in a sheet map to the same target, only the leftmost is flagged as `kept`.
    """
    # Sheets have few headers. Collecting them deduplicates, and this and downstream windows reuse the partitioning.
    by_sheet = cells.filter(F.col("row_no") == header_row()).groupBy("sheet_id")
    headers = by_sheet.agg(
        F.collect_set(F.struct("layout", "col_no", "cell_text")).alias("headers")
    )
    mapped = headers.select("sheet_id", F.inline("headers")).withColumn(
        "target", F.get(matching_targets(rules), 0)
    )
    first_col_no = F.min("col_no").over(Window.partitionBy("sheet_id", "target"))
    is_first_match = F.isnotnull("target") & (F.col("col_no") == first_col_no)
    return mapped.select(
        "sheet_id",
        "col_no",
        F.col("cell_text").alias("header"),
        "target",
        is_first_match.alias("kept"),
    )


def require_columns(
    cells: DataFrame,
    rules: Sequence[HeaderRule],
    keys: Sequence[str] = SHEET_KEY,
    **extra_aggs: Column
) -> DataFrame:
    """Validate required columns, returning one row per sheet with `accepted`, `missing` and any `extra_aggs`."""
    target = F.when(F.col("row_no") == header_row(), F.get(matching_targets(rules), 0))

    def find_missing_columns(layout: Layout) -> Column:
        return F.concat_ws(
            ",",
            *(
                F.when(F.count_if(F.col("target") == name) == 0, name)
                for name in layout.required
            ),
        )

    missing = lookup(
        "layout",
        {name: find_missing_columns(layout) for name, layout in LAYOUTS.items()},
    )
    by_sheet = cells.withColumn("target", target).groupBy(*keys, "layout")
    return by_sheet.agg(
        (missing == "").alias("accepted"),
        missing.alias("missing"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )


def filter_cells_by_sheet(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Keep the cells that belong to the given sheets."""
    return cells.join(sheets, "sheet_id", "left_semi")


def extract_sheet_rows(
    cells: DataFrame,
    layout: str,
    rules: Sequence[HeaderRule],
    keys: Sequence[str] = SHEET_KEY,
    accepted_only: bool = True,
    date_patterns: Sequence[str] = (ISO,),
) -> DataFrame:
    """Extract the rows below the header in sheets of one layout, with `obs_date` and a numeric column per measure.

    Blank cells, unparseable text and missing columns all become null. With `accepted_only`, sheets
    missing a required column are skipped. Dates are parsed with `date_patterns` (`ISO` by default).
    """
    cells, rules = cells.filter(F.col("layout") == layout), [
        rule for rule in rules if rule.layout == layout
    ]
    headers = map_headers(cells, rules).filter("kept")
    if accepted_only:
        required = LAYOUTS[layout].required
        n_found = F.count_if(F.col("target").isin(*required)).over(
            Window.partitionBy("sheet_id")
        )
        headers = headers.withColumn("n_found", n_found).filter(
            F.col("n_found") == len(required)
        )
    data_cells = cells.filter(F.col("row_no") > LAYOUTS[layout].header_row).join(
        headers, ["sheet_id", "col_no"]
    )
    is_date = F.col("target") == DATE_FIELD
    parsed = data_cells.withColumns(
        {
            "series": F.col("target"),
            "value": F.when(~is_date, coerce_number("cell_text")),
        }
    )
    obs_date = F.max(F.when(is_date, parse_any_date("cell_text", date_patterns)))
    return align_outer(
        parsed, get_layout_measures(layout, rules), [*keys, "row_no"], obs_date=obs_date
    )


def extract_sheet_records(
    cells: DataFrame,
    rules: Sequence[HeaderRule],
    date_patterns: Sequence[str] = (ISO,),
    keys: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Extract one record per row below the header that has any cell, from accepted sheets of all layouts.

    `date_text` holds the date or year cell, and `cells` holds the numeric (target, value) pairs of mapped columns.
    When `is_dated` is true, `observations` holds the same values as (series, obs_date, value) structs.
    """
    valid_sheets = require_columns(
        cells.filter(F.col("row_no") == header_row()), rules, ["sheet_id"]
    ).filter("accepted")
    headers = (
        map_headers(cells, rules).filter("kept").select("sheet_id", "col_no", "target")
    )
    data_cells = filter_cells_by_sheet(
        cells.filter(F.col("row_no") > header_row()), valid_sheets
    ).join(headers, ["sheet_id", "col_no"], "left")
    is_date_field = F.col("target").isin(DATE_FIELD, YEAR_FIELD)
    parsed = data_cells.withColumn(
        "value", F.when(~is_date_field, coerce_number("cell_text"))
    )
    records = parsed.groupBy(*keys, "layout", "row_no").agg(
        F.max(F.when(is_date_field, F.col("cell_text"))).alias("date_text"),
        F.sort_array(
            F.collect_set(F.when(F.isnotnull("value"), F.struct("target", "value")))
        ).alias("cells"),
    )

    is_cpi = F.col("layout") == "cpi"
    date = F.col("date")
    year_start = year_month_to_date(coerce_number("date_text"), F.lit(MONTH_NAMES[0]))

    def to_observation(cell: Column) -> Column:
        series = F.when(is_cpi, US_PRICE_LEVEL).otherwise(cell.target)
        obs_date = F.when(
            is_cpi, year_month_to_date(F.year(date), cell.target)
        ).otherwise(date)
        return F.struct(
            series.alias("series"),
            obs_date.alias("obs_date"),
            cell.value.alias("value"),
        )

    records = records.withColumn(
        "date",
        F.when(is_cpi, year_start).otherwise(
            parse_any_date("date_text", date_patterns)
        ),
    )
    output_columns = {
        "is_dated": date.isNotNull(),
        "observations": F.when(date.isNotNull(), F.transform("cells", to_observation)),
    }
    return records.withColumns(output_columns).drop("date")


def unpivot_months(
    df: DataFrame, keys: Sequence[str], year_col: str = YEAR_FIELD
) -> DataFrame:
    """Unpivot the available month columns (`Jan` to `Dec`) into rows of `period` and `value`.

    Null values and rows without a valid year are dropped.
    """
    month_columns = [name for name in MONTH_NAMES if name in df.columns]
    unpivoted = df.unpivot([*keys, year_col], month_columns, "month", "value")
    monthly_values = unpivoted.select(
        *keys, year_month_to_date(year_col, "month").alias("period"), "value"
    )
    return monthly_values.dropna(subset=["period", "value"])
