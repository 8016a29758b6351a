"""Time-series panels and per-series profiles.

A series is identified by its key columns, NULL being a value of its own. Profiles
are aggregations grouped by the key, so Spark combines partial aggregates map-side
before the shuffle and a hot series costs one small row per task, never one task
holding the whole series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecast.functions.calendar import truncate_to_day
from farecast.functions.keys import SERIES_KEY, null_safe_on, series_label
from farecast.session import broadcast_if_bounded, materialize


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def build_panel(df: DataFrame, key=SERIES_KEY, time: str = "date_time", target: str = "revenue",
                grain: str | None = None) -> DataFrame:
    """Long panel: mean target per series and timestamp (or per ``grain`` bucket).

    ``grain='day'`` buckets timestamps to their calendar day. Rows with NULL time
    are left out; the mean ignores NULL targets and is NULL when all are NULL.
    """
    ds = truncate_to_day(time) if grain == "day" else F.col(time)
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(*[F.col(k) for k in key], ds.alias("ds"))
        .agg(F.avg(F.col(target).cast("double")).alias("y"))
        .select(*key, series_label(key).alias("ts_id"), "ds", "y")
    )


def daily_panel(df: DataFrame, key=SERIES_KEY, time: str = "date_time", target: str = "revenue") -> DataFrame:
    """Daily panel of points with a time and a target: one mean per series and day."""
    kept = df.where(F.col(time).isNotNull() & F.col(target).isNotNull())
    return build_panel(kept, key, time, target, grain="day")


def series_slice(df: DataFrame, values: dict, time: str = "date_time", target: str = "revenue") -> DataFrame:
    """Time and target of the rows of one series (exact, NULL-safe key match)."""
    cond = None
    for k, v in values.items():
        c = F.col(k).eqNullSafe(F.lit(v))
        cond = c if cond is None else cond & c
    return df.where(cond).select(time, target)


def series_time_range(df: DataFrame, key=SERIES_KEY, time: str = "date_time") -> DataFrame:
    return df.groupBy(*key).agg(
        F.min(time).alias("start_time"), F.max(time).alias("end_time"),
        F.count(F.lit(1)).alias("rows"),
    )


QUARTILES = (0.25, 0.5, 0.75)
# Series of fewer values than this are ranked whole, longer ones only around their quartiles.
LONG_SERIES = 10_000
_BRACKET = 0.001


def _exact_quartiles(rows: DataFrame, profile: DataFrame, key: list[str]) -> DataFrame:
    """``__q`` per series: exact quartiles of ``__v``, interpolated between closest ranks.

    ``profile`` brackets each quartile (``__near``, from a sketch). Values below a bracket are
    only counted; those inside it, about a five-hundredth of the series, are counted per
    distinct value and ranked. So no task ever sorts a whole long series.
    """
    place = lambda i, q: F.struct(
        F.lit(i).alias("i"), (F.lit(q) * (F.col("n") - 1)).alias("at"),
        F.when(F.col("n") < LONG_SERIES, F.col("min")).otherwise(F.col("__near")[2 * i]).alias("low"),
        F.when(F.col("n") < LONG_SERIES, F.col("max")).otherwise(F.col("__near")[2 * i + 1]).alias("high"))
    wanted = profile.where("n > 0").select(*[F.col(k).alias(f"__{k}") for k in key],
                                           F.array(*[place(i, q) for i, q in enumerate(QUARTILES)]).alias("__places"))
    wanted = broadcast_if_bounded(wanted)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])
    near = (rows.join(wanted, same).select(*key, "__v", F.explode("__places").alias("__p")).where("__v <= __p.high")
            .groupBy(*key, "__p", F.when(F.col("__v") >= F.col("__p.low"), F.col("__v")).alias("__v")).count())
    upto = F.sum("count").over(Window.partitionBy(*key, "__p.i").orderBy(F.col("__v").asc_nulls_first()))
    at_rank = lambda rank: F.min(F.when(F.col("__upto") > rank(F.col("__p.at")), F.col("__v")))
    share = F.first("__p.at") - F.floor(F.first("__p.at"))
    value = at_rank(F.floor) * (1 - share) + at_rank(F.ceil) * share
    each = near.withColumn("__upto", upto).groupBy(*key, F.col("__p.i").alias("__i")).agg(value.alias("__x"))
    return each.groupBy(*key).agg(F.array(*[F.max(F.when(F.col("__i") == i, F.col("__x"))) for i in range(3)]).alias("__q"))


def series_describe(df: DataFrame, key=SERIES_KEY, target: str = "revenue", approx: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max of the non-NULL target.

    Exact quartiles interpolate linearly between closest ranks. ``approx=True``
    uses Greenwald-Khanna sketches instead (rank error at most n / ``accuracy``),
    which read the rows once.
    """
    v = F.col("__v")
    rows = df.select(*key, F.col(target).cast("double").alias("__v"))
    points = list(QUARTILES) if approx else [q + side for q in QUARTILES for side in (-_BRACKET, _BRACKET)]
    if not approx:
        rows = materialize(rows, df.sparkSession, "series_values")
    profile = rows.groupBy(*key).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.percentile_approx(v, points, accuracy).alias("__q" if approx else "__near"), F.max(v).alias("max"),
    )
    if not approx:
        profile = materialize(profile, df.sparkSession, "series_profile")
        quartiles = _exact_quartiles(rows.where(v.isNotNull()), profile, list(key))
        profile = profile.join(quartiles, null_safe_on(profile, quartiles, key), "left").select(profile["*"], "__q")
    return profile.select(
        *key, "n", "mean", "std", "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max",
    )


def series_null_counts(df: DataFrame, key=SERIES_KEY, target: str = "revenue") -> DataFrame:
    return df.groupBy(*key).agg(F.count_if(F.col(target).isNull()).alias(f"null_{target}"))


def distinct_series(df: DataFrame, key=SERIES_KEY) -> DataFrame:
    return df.select(*key).distinct()


SPLINTER_KEY = [
    "source", "destination", "price_type", "promocode", "customer_type", "product_type",
    "source_wind", "destination_wind", "source_humidity",
]


def distinct_series_count_approx(df: DataFrame, key=SPLINTER_KEY, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct keys (NULL and NaN values of their own) and exact rows.

    The key is hashed as one struct so NULL fields still count as values; -0.0 is
    folded into 0.0 so equal numbers hash alike.
    """
    norm = []
    for k in key:
        if dict(df.dtypes)[k] in ("double", "float"):
            norm.append((F.col(k) + F.lit(0.0)).alias(k))
        else:
            norm.append(F.col(k))
    return df.agg(
        F.approx_count_distinct(F.struct(*norm), rsd).cast("bigint").alias("approx_series"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_per_series(panel: DataFrame, n: int = 2, key: str = "ts_id", order: str = "ds") -> DataFrame:
    """The ``n`` latest points of each series, latest first.

    A window per series: after daily or per-timestamp aggregation a series holds
    at most one row per time point, which bounds the per-task sort.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (
        panel.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
        .orderBy(key, "__r").drop("__r")
    )
