"""Star schema to the wide revenue table.

The fact joins its seven dimensions with inner equality joins; location plays two
roles (origin and destination). Dimensions are broadcast only when a bounded count
proves them small, so the fact is never shuffled for a dimension lookup; a
dimension that grows past the bound falls back to a shuffled join that adaptive
execution can still re-plan. A hot key (one hub airport on a tenth of the rows)
costs nothing in a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.functions.calendar import truncate_to_second
from farecast.session import broadcast_all_bounded
from farecast.sources.schemas import WIDE_REVENUE


@dataclass(frozen=True)
class DimensionRole:
    """One dimension lookup: fact key -> dimension key, label -> output column."""

    dimension: str
    fact_key: str
    dim_key: str
    label: str
    output: str


# The airline star: which fact key meets which dimension, and what it becomes.
AIRLINE_ROLES = (
    DimensionRole("dim_location", "source_id", "location_id", "location_name", "source"),
    DimensionRole("dim_location", "destination_id", "location_id", "location_name", "destination"),
    DimensionRole("dim_customer_type", "customer_type_id", "id", "description", "customer_type"),
    DimensionRole("dim_product", "product_type_id", "product_id", "description", "product_type"),
    DimensionRole("dim_flight", "flight_id", "flight_id", "description", "flight"),
    DimensionRole("dim_price", "price_type_id", "price_id", "description", "price_type"),
    DimensionRole("dim_promotion", "promocode_id", "price_id", "description", "promocode"),
    DimensionRole("dim_currency", "currency_id", "currency_id", "description", "description"),
)


def star_denormalize(fact: DataFrame, dims: dict[str, DataFrame], roles=AIRLINE_ROLES) -> DataFrame:
    """Wide revenue table: one row per fact row and matching set of dimension rows.

    NULL or orphan keys drop the row (inner joins); a dimension key present twice
    yields one row per match. ``date`` is truncated to the whole second.
    """
    out = fact
    sides = broadcast_all_bounded({r.dimension: dims[r.dimension] for r in roles})
    for i, role in enumerate(roles):
        side = sides[role.dimension].select(
            F.col(role.dim_key).alias(f"__k{i}"), F.col(role.label).alias(f"__v{i}")
        )
        out = out.join(side, out[role.fact_key] == side[f"__k{i}"], "inner")
        out = out.withColumnRenamed(f"__v{i}", f"__role_{role.output}").drop(f"__k{i}")
    projected = []
    for field in WIDE_REVENUE.fields:
        name = field.name
        if name == "date_time":
            projected.append(truncate_to_second(F.col("date")).alias("date_time"))
        elif f"__role_{name}" in out.columns:
            projected.append(F.col(f"__role_{name}").alias(name))
        else:
            projected.append(F.col(name))
    return out.select(*projected)


def key_matches(fact: DataFrame, dims: dict[str, DataFrame], roles=AIRLINE_ROLES) -> DataFrame:
    """Every fact row with, per key, how many dimension rows it matches (``__n_<key>``; 0 for none or NULL)."""
    sides = broadcast_all_bounded({r.dimension: dims[r.dimension] for r in roles})
    out = fact
    for role in roles:
        count = f"__n_{role.fact_key}"
        side = sides[role.dimension].groupBy(F.col(role.dim_key).alias(role.fact_key)).agg(F.count(F.lit(1)).alias(count))
        out = out.join(side, role.fact_key, "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return out
