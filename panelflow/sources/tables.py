"""Readers for the Parquet tables a deployment keeps in one folder.

Every table is ``<folder>/<name>.parquet``.  Readers return lazy DataFrames:
column pruning and filter pushdown reach the Parquet scan through Catalyst, so
callers should select what they need instead of asking for a narrow read here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Measure columns of the daily fact tables; every other non-load column is a key.
MEASURES = ("uniqueguids", "uniquevisitors", "pageviews")
# Columns that describe the delivery of a row, not the row itself.
LOAD_COLUMNS = ("tier", "delivered_at")


@dataclass(frozen=True)
class FactTable:
    name: str
    columns: tuple[str, ...]
    measure: str  # the visitor measure the checks sum

    @property
    def time_column(self) -> str:
        return time_column(self.columns)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return key_columns(self.columns)


def time_column(columns) -> str:
    """``date`` if the table has one, else ``udate``."""
    cols = list(columns)
    if "date" in cols:
        return "date"
    if "udate" in cols:
        return "udate"
    raise ValueError(f"no time column among {cols}")


def key_columns(columns, measures=MEASURES, load_columns=LOAD_COLUMNS) -> tuple[str, ...]:
    """All columns except measures and load columns, in table order."""
    return tuple(c for c in columns if c not in measures and c not in load_columns)


# The fact tables of the daily web-panel deliveries, as stored.
VIEWING = FactTable(
    "viewing_daily",
    ("udate", "countrycode", "platform", "episodeid", "gender", "age", "uniquevisitors", "pageviews",
     "tier", "delivered_at"),
    "uniquevisitors",
)
CHECKOUT = FactTable(
    "checkout_visits",
    ("udate", "domain", "countrycode", "platform", "browsertype", "gender", "age", "episodeid", "path",
     "params", "uniqueguids", "pageviews", "tier", "delivered_at"),
    "uniqueguids",
)
LOANS = FactTable(
    "loan_applications",
    ("date", "loanamount", "loanpurpose", "creditscore", "approved", "uniquevisitors", "tier", "delivered_at"),
    "uniquevisitors",
)
FACT_TABLES = (VIEWING, CHECKOUT, LOANS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def viewing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VIEWING.name)


def checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHECKOUT.name)


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOANS.name)
