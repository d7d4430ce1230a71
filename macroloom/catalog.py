"""Configuration: the series catalog for the panels and the spreadsheet header mapping rules.

Both are inherently small. They are collected to the driver once, with a row limit, and enter query plans
as literals, so filters on them are pushed down to the scans and no join or broadcast is needed.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from macroloom.functions import MONTH_NAMES

MAX_CONFIG_ROWS = 10_000

# Series that calculations reference by name.
MONTHLY_INFLATION = "ipc_mensual"
ANNUAL_INFLATION = "ipc_interanual"
EXPECTED_INFLATION = "rem_interanual"
US_PRICE_LEVEL = "us_cpi"
WHOLESALE_RATE = "tc_mayorista"
RETAIL_RATE = "tc_minorista"
LOWER_BAND = "banda_inferior"
UPPER_BAND = "banda_superior"
COUNTRY_RISK = "riesgo_pais"
OVERNIGHT_RATE = "tasa_fed"
LOCAL_INTEREST_RATES = (
    "tasa_politica_tea",
    "badlar_tea",
    "tamar_tea",
    "baibar_tea",
    "tm20_tea",
)

# Derived columns of the monthly panel. PREMIUMS maps each parallel exchange rate to its premium column.
PREMIUMS = {
    "dolar_mep": "brecha_mep",
    "dolar_blue": "brecha_blue",
    "dolar_ccl": "brecha_ccl",
}
PARALLEL_RATES = tuple(PREMIUMS)
LOCAL_PRICE_INDEX = "ipc_index"
US_PRICE_INDEX = "us_cpi_index"
WHOLESALE_CHANGE = "tc_mayorista_var"
NOMINAL_SUFFIX = "_corriente"

# The name of the date column in sheets and published documents, and of the year column in price level sheets.
DATE_FIELD = "fecha"
YEAR_FIELD = "Year"


@dataclass(frozen=True)
class Series:
    """One measure of the monthly panel.

    `feed` is its variable id in the paginated source, if any. `deflator` is `local`,
    `us` or `none`. A `daily` series is also in the daily panel. `lag_rows` is the number of rows
    by which it is lagged in the monthly panel.
    """

    name: str
    feed: str | None = None
    deflator: str = "none"
    daily: bool = False
    lag_rows: int = 0


@dataclass(frozen=True)
class HeaderRule:
    """Maps headers that match `pattern` in a sheet layout to the column name `target`."""

    layout: str
    match_mode: str
    pattern: str
    target: str


@dataclass(frozen=True)
class Catalog:
    """The series of the panels, in column order."""

    series: tuple[Series, ...]

    def __post_init__(self) -> None:
        used_names = {"entity", "period", "series", "value", DATE_FIELD}
        for name in self.names:
            if not name.isidentifier() or name.lower() in used_names:
                raise ValueError(
                    f"the series {name!r} cannot name a column of the panels"
                )
            used_names.add(name.lower())

    @classmethod
    def from_table(cls, table: DataFrame) -> "Catalog":
        """Read a `series_catalog` table. Standard series keep their order and others follow, sorted by name."""
        series_by_name = {
            row.series: Series(
                row.series, row.feed, row.deflator, row.daily, row.lag_rows
            )
            for row in _collect_config_rows(table)
        }
        return cls(
            tuple(
                series_by_name[name]
                for name in _order_names(list(series_by_name), STANDARD_CATALOG.names)
            )
        )

    @property
    def names(self) -> list[str]:
        """The names of all series."""
        return [series.name for series in self.series]

    @property
    def daily_names(self) -> list[str]:
        """The names of the series in the daily panel."""
        return _order_names(
            [series.name for series in self.series if series.daily], DAILY_COLUMN_ORDER
        )

    @property
    def feeds(self) -> dict[str, str]:
        """A mapping from variable id to series name."""
        return {
            series.feed: series.name
            for series in self.series
            if series.feed is not None
        }

    @property
    def lags(self) -> dict[str, int]:
        """A mapping from series name to lag in rows, for lagged series only."""
        return {
            series.name: series.lag_rows
            for series in self.series
            if series.lag_rows > 0
        }

    @property
    def fingerprint(self) -> str:
        """A hash of the catalog that changes whenever the same history would produce different panels."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def deflated_by(self, deflator: str) -> list[str]:
        """Return the names of the series deflated by the given price index, `local` or `us`."""
        return [series.name for series in self.series if series.deflator == deflator]

    def at_grain(self, grain: str) -> "Catalog":
        """Filter the catalog by grain: all series for `month`, only daily series for `day`."""
        return Catalog(
            tuple(series for series in self.series if series.daily or grain == "month")
        )


def header_rules_from_table(table: DataFrame) -> tuple[HeaderRule, ...]:
    """Read a `header_rules` table in priority order and append `CPI_RULES`."""
    rows = sorted(_collect_config_rows(table), key=lambda row: row.priority)
    return (
        tuple(
            HeaderRule(row.layout, row.match_mode, row.pattern, row.target)
            for row in rows
        )
        + CPI_RULES
    )


def _collect_config_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"a configuration table may have at most {MAX_CONFIG_ROWS} rows"
        )
    return rows


def _order_names(names: list[str], preferred_order: list[str]) -> list[str]:
    return [name for name in preferred_order if name in names] + sorted(
        set(names) - set(preferred_order)
    )


DAILY_COLUMN_ORDER = ["badlar_tea", "tamar_tea", LOWER_BAND, UPPER_BAND, COUNTRY_RISK]

# The standard series with their central bank variable ids, used when no catalog table is given.
STANDARD_CATALOG = Catalog(
    (
        # Loans, deposits, money and liquidity instruments in local currency
        Series("adelantos", "110", "local"),
        Series("documentos", "111", "local"),
        Series("hipotecarios", "112", "local"),
        Series("prendarios", "113", "local"),
        Series("personales", "114", "local"),
        Series("tarjetas", "115", "local"),
        Series("cc", "85", "local"),
        Series("ca", "86", "local"),
        Series("plazo_fijo", "24", "local"),
        Series("base_monetaria", "15", "local"),
        Series("m2", "109", "local"),
        Series("m2_transaccional", "197", "local"),
        Series("circulacion_monetaria", "16", "local"),
        Series("billetes_monedas", "17", "local"),
        Series("pases_pasivos", "152", "local"),
        Series("lefi", "196", "local"),
        # Amounts in dollars
        Series("depositos_usd", "108", "us"),
        Series("prestamos_usd", "125", "us"),
        Series("reservas", "1", "us"),
        Series("compra_divisas", "78", "us"),
        # Official exchange rates
        Series("tc_mayorista", "5", "local"),
        Series("tc_minorista", "4", "local"),
        # Monthly, annual and expected inflation
        Series("ipc_mensual", "27"),
        Series("ipc_interanual", "28"),
        Series("rem_interanual", "29", lag_rows=12),
        # Local interest rates
        Series("tasa_politica_tea", "161"),
        Series("badlar_tea", "35", daily=True),
        Series("tamar_tea", "45", daily=True),
        Series("baibar_tea", "11"),
        Series("tm20_tea", "8"),
        # Market quotes
        Series("dolar_mep", deflator="local"),
        Series("dolar_blue", deflator="local"),
        Series("dolar_ccl", deflator="local"),
        Series("riesgo_pais", daily=True),
        Series("tasa_fed"),
        # Real exchange rate indices
        Series("itcrm"),
        Series("tcr_brasil"),
        Series("tcr_canada"),
        Series("tcr_chile"),
        Series("tcr_usa"),
        Series("tcr_mexico"),
        Series("tcr_uruguay"),
        Series("tcr_china"),
        Series("tcr_india"),
        Series("tcr_japon"),
        Series("tcr_reino_unido"),
        Series("tcr_suiza"),
        Series("tcr_zona_euro"),
        Series("tcr_vietnam"),
        # Exchange rate bands and the dollar price level
        Series("banda_inferior", deflator="local", daily=True),
        Series("banda_superior", deflator="local", daily=True),
        Series("us_cpi"),
    )
)

# Price level tables are machine-generated, so their headers must match exactly.
CPI_RULES = tuple(
    HeaderRule("cpi", "exact", name, name) for name in (YEAR_FIELD, *MONTH_NAMES)
)

# The header spellings of the standard workbooks, used when no rule table is given. The first match wins.
STANDARD_HEADER_RULES = (
    HeaderRule("real_fx", "contains", "fecha", "fecha"),
    HeaderRule("real_fx", "contains", "período", "fecha"),
    HeaderRule("real_fx", "contains", "periodo", "fecha"),
    HeaderRule("real_fx", "equals", "itcrm", "itcrm"),
    HeaderRule("real_fx", "contains", "brasil", "tcr_brasil"),
    HeaderRule("real_fx", "contains", "canadá", "tcr_canada"),
    HeaderRule("real_fx", "contains", "canada", "tcr_canada"),
    HeaderRule("real_fx", "contains", "chile", "tcr_chile"),
    HeaderRule("real_fx", "contains", "estados unidos", "tcr_usa"),
    HeaderRule("real_fx", "contains", "usa", "tcr_usa"),
    HeaderRule("real_fx", "contains", "méxico", "tcr_mexico"),
    HeaderRule("real_fx", "contains", "mexico", "tcr_mexico"),
    HeaderRule("real_fx", "contains", "uruguay", "tcr_uruguay"),
    HeaderRule("real_fx", "contains", "china", "tcr_china"),
    HeaderRule("real_fx", "contains", "india", "tcr_india"),
    HeaderRule("real_fx", "contains", "japón", "tcr_japon"),
    HeaderRule("real_fx", "contains", "japon", "tcr_japon"),
    HeaderRule("real_fx", "contains", "reino unido", "tcr_reino_unido"),
    HeaderRule("real_fx", "contains", "suiza", "tcr_suiza"),
    HeaderRule("real_fx", "contains", "zona euro", "tcr_zona_euro"),
    HeaderRule("real_fx", "contains", "vietnam", "tcr_vietnam"),
    HeaderRule("bands", "contains", "fecha", "fecha"),
    HeaderRule("bands", "contains", "inferior", "banda_inferior"),
    HeaderRule("bands", "contains", "superior", "banda_superior"),
    *CPI_RULES,
)
