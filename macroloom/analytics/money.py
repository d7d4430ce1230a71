"""Money and credit aggregates and ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import (
    LOCAL_PRICE_INDEX,
    MONTHLY_INFLATION,
    WHOLESALE_RATE,
    Catalog,
)
from macroloom.functions import deflate
from macroloom.operators.history import filter_catalog_series
from macroloom.operators.panels import RETENTION, forward_fill_months
from macroloom.operators.windows import chain_index_to_last, keep_last_n

# Component series of local currency loans and deposits.
LOANS = (
    "adelantos",
    "documentos",
    "hipotecarios",
    "prendarios",
    "personales",
    "tarjetas",
)
DEPOSITS = ("cc", "ca", "plazo_fijo")
DOLLAR_DEPOSITS = "depositos_usd"
RESERVES = "reservas"
BROAD_MONEY = "m2"
BASE_MONEY = "base_monetaria"


def money_and_credit(
    history: DataFrame, catalog: Catalog, max_months: int = RETENTION["month"]
) -> DataFrame:
    """Compute loans, deposits, dollarisation, the money multiplier and reserve cover for each monthly panel row.

    A total is null if any component is missing, so that totals stay comparable over time.
    """
    series_names = [
        *LOANS,
        *DEPOSITS,
        DOLLAR_DEPOSITS,
        RESERVES,
        BROAD_MONEY,
        BASE_MONEY,
        WHOLESALE_RATE,
        MONTHLY_INFLATION,
    ]
    monthly = forward_fill_months(
        filter_catalog_series(history, catalog).repartition("entity"), series_names
    )
    monthly = keep_last_n(
        monthly.withColumn(LOCAL_PRICE_INDEX, chain_index_to_last(MONTHLY_INFLATION)),
        max_months,
    )
    loans = _sum_columns(LOANS)
    deposits = _sum_columns(DEPOSITS)
    fx_rate = F.col(WHOLESALE_RATE)
    dollar_deposits = F.col(DOLLAR_DEPOSITS) * fx_rate
    return monthly.select(
        "entity",
        "period",
        loans.alias("loans"),
        deposits.alias("deposits"),
        deflate(loans, LOCAL_PRICE_INDEX).alias("real_loans"),
        deflate(deposits, LOCAL_PRICE_INDEX).alias("real_deposits"),
        F.try_divide(loans, deposits).alias("loan_to_deposit"),
        F.try_divide(dollar_deposits, dollar_deposits + deposits).alias("dollar_share"),
        F.try_divide(BROAD_MONEY, BASE_MONEY).alias("money_multiplier"),
        F.try_divide(F.col(RESERVES) * fx_rate, BASE_MONEY).alias("reserve_cover"),
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    return sum(map(F.col, columns[1:]), F.col(columns[0]))
