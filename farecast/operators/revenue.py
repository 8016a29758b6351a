"""Typing of the positional CSV feed, the ACTUAL union, and the discount view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.functions.text import invalid_text_count, plain_decimal, plain_integer, timestamp_text
from farecast.sources.schemas import WIDE_COLUMNS, WIDE_REVENUE

TEXT_COLUMNS = [f.name for f in WIDE_REVENUE.fields if f.dataType.simpleString() == "string"]
WEATHER_COLUMNS = ["source_wind", "destination_wind", "source_humidity", "destination_humidity"]
HEADER_ID = "id"


def name_positional(raw: DataFrame, names=WIDE_COLUMNS) -> DataFrame:
    """Name ``_c0.._cN`` by position."""
    return raw.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)])


def typed_feed_columns(named: DataFrame) -> list:
    """Typed expressions for the wide table's columns over all-text input."""
    exprs = []
    for field in WIDE_REVENUE.fields:
        n = field.name
        if n == "year":
            exprs.append(plain_integer(n).alias(n))
        elif n in WEATHER_COLUMNS:
            exprs.append(plain_decimal(n, "double").alias(n))
        elif n == "revenue":
            exprs.append(plain_decimal(n, "decimal(18,4)").alias(n))
        elif n == "date_time":
            exprs.append(timestamp_text(n).alias(n))
        else:
            exprs.append(F.col(n))
    return exprs


def type_revenue_feed(raw: DataFrame) -> DataFrame:
    """All-text positional feed -> the wide table's 18 typed columns.

    The header line (``_c0`` exactly ``id``) is dropped; every other row is kept,
    repeats included. Text stays as sent; numbers and times are parsed strictly.
    """
    named = name_positional(raw).where(F.col("id").isNull() | (F.col("id") != HEADER_ID))
    return named.select(*typed_feed_columns(named))


def feed_parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed column, the number of non-empty cells that failed to parse (one row)."""
    named = name_positional(raw).where(F.col("id").isNull() | (F.col("id") != HEADER_ID))
    typed = dict(zip(WIDE_COLUMNS, typed_feed_columns(named)))
    checked = [n for n in WIDE_COLUMNS if n not in TEXT_COLUMNS]
    return named.agg(*[F.sum(invalid_text_count(F.col(n), typed[n])).alias(n) for n in checked])


def keep_category(df: DataFrame, categories, column: str = "data_category") -> DataFrame:
    """Rows whose category equals one of ``categories`` exactly (no trimming or case folding)."""
    return df.where(F.col(column).isin(list(categories)))


def union_actuals(*tables: DataFrame) -> DataFrame:
    """ACTUAL rows of each table, concatenated by position, repeats kept.

    Each input is conformed to the wide table's types first, then filtered; the
    filter sits under the union so it reaches every scan.
    """
    parts = [
        keep_category(t.select(*[F.col(c).cast(f.dataType).alias(f.name)
                                 for c, f in zip(t.columns, WIDE_REVENUE.fields)]), ["ACTUAL"])
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


DISCOUNT_FARE = "DISCOUNT FARE"
# 5 / 100 as an exact decimal: decimal(18,4) times decimal(3,2) is exactly decimal(22,6).
DISCOUNT_RATE = "0.05"


def discount_features(consolidated: DataFrame) -> DataFrame:
    """13-column view: the discount amount for discount fares and the undiscounted revenue.

    ``revenue_with_discount`` is revenue * 5 / 100 for price_type exactly
    'DISCOUNT FARE' and NULL otherwise (it is the amount of the discount).
    """
    amount = F.col("revenue") * F.lit(DISCOUNT_RATE).cast("decimal(3,2)")
    return consolidated.select(
        "source", "destination", "flight", "price_type",
        F.when(F.col("price_type") == DISCOUNT_FARE, amount).cast("decimal(22,6)")
        .alias("revenue_with_discount"),
        "promocode", "customer_type", "product_type", *WEATHER_COLUMNS,
        F.col("revenue").alias("revenue_without_discount"),
    )


def monthly_revenue(wide: DataFrame) -> DataFrame:
    """Exact decimal revenue by calendar month, year and scenario; month then year order."""
    return (
        wide.groupBy(F.month("date_time").alias("month"), F.col("year"), F.col("data_category"))
        .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("year").asc_nulls_last(),
                 F.col("data_category").asc_nulls_last())
    )
