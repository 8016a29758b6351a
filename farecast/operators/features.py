"""Model features: label codebooks, standard scaling, splits, keyed feature tables.

Fitted state is data: the codebook is a table of (column_name, label, code) and the
scaler a table of (feature, mean, std). Scoring joins or reads them back instead of
refitting on the rows it scores.
"""

from __future__ import annotations

import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecast.functions.calendar import micros_since_epoch, ntz_literal, shift_calendar
from farecast.functions.text import plain_decimal
from farecast.session import broadcast_if_bounded, materialize

# Label columns that get ordinal codes.
LABEL_COLUMNS = [
    "source", "destination", "product_type", "customer_type", "data_category", "price_type",
    "flight", "promocode",
]
# The network's ten inputs, in order.
MODEL_FEATURES = [
    "year", "source", "destination", "price_type", "flight", "promocode", "product_type",
    "customer_type", "source_wind", "destination_wind",
]
NUMERIC_FEATURES = ["year", "source_wind", "destination_wind"]
UNSEEN = -1


def fit_codebook(df: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Zero-based codes per column in binary (code point) label order; NULL gets none."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in cols
    ])).alias("e")).select("e.*").where(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("label")
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_labels(df: DataFrame, codebook: DataFrame, cols, prefix: str = "") -> DataFrame:
    """Replace each label column by its code; NULL and unseen labels become -1.

    ``prefix`` names the data columns (``prefix + column``) while the codebook is
    looked up by the plain column name.
    """
    book = broadcast_if_bounded(codebook)
    out = df
    for i, c in enumerate(cols):
        side = book.where(F.col("column_name") == c).select(
            F.col("label").alias(f"__l{i}"), F.col("code").alias(f"__c{i}"))
        out = (out.join(side, out[prefix + c] == side[f"__l{i}"], "left")
               .withColumn(prefix + c, F.coalesce(F.col(f"__c{i}"), F.lit(UNSEEN)))
               .drop(f"__l{i}", f"__c{i}"))
    return out


def numeric_features(df: DataFrame, features=MODEL_FEATURES, prefix: str = "") -> DataFrame:
    """Features as doubles with NaN turned into NULL."""
    names = [prefix + c for c in features]
    exprs = []
    for c in names:
        v = F.col(c).cast("double")
        exprs.append(F.when(~F.isnan(v), v).alias(c))
    return df.select(*[c for c in df.columns if c not in names], *exprs)


def fit_scaler(encoded: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Mean and population deviation of each feature over its non-NULL values."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = encoded.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
        for c in features
    ])).alias("s")).select("s.*")


def scaler_params(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The scaler table as a small dict (one entry per feature, never data-sized)."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], features=MODEL_FEATURES,
                 prefix: str = "") -> DataFrame:
    """(x - mean) / std per feature; 0 where std is 0; NULL stays NULL."""
    out = []
    for c in features:
        mean, std = params[c]
        x = F.col(prefix + c).cast("double")
        if mean is None:
            scaled = F.lit(None).cast("double")
        elif not std:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(mean)) / F.lit(std)
        out.append(scaled.alias(prefix + c))
    names = [prefix + c for c in features]
    return df.select(*[c for c in df.columns if c not in names], *out)


def prepare_features(df: DataFrame, codebook: DataFrame, params, features=MODEL_FEATURES,
                     prefix: str = "") -> DataFrame:
    """Encode labels with the training codebook, then scale with training statistics."""
    labels = [c for c in features if c not in NUMERIC_FEATURES]
    encoded = encode_labels(df, codebook, labels, prefix)
    return apply_scaler(numeric_features(encoded, features, prefix), params, features, prefix)


def model_inputs(df: DataFrame, codebook: DataFrame, params, year_shift: int = 0,
                 features=MODEL_FEATURES, prefix: str = "x_") -> DataFrame:
    """``df`` plus prepared copies of the features named ``prefix + feature``.

    ``year_shift`` moves the year before encoding (next-year scoring).
    """
    copies = [(F.col(c) + year_shift if c == "year" and year_shift else F.col(c)).alias(prefix + c)
              for c in features]
    return prepare_features(df.select("*", *copies), codebook, params, features, prefix)


def hash_split(df: DataFrame, key: str = "id", seed: int = 123, train_fraction: float = 0.75,
               buckets: int = 10_000) -> DataFrame:
    """'train' or 'test' from a hash of the key text and the seed.

    The assignment depends only on (key, seed): reruns, partitioning and executor
    loss cannot move a row, and every row of one key lands on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(buckets))
    return df.withColumn("split", F.when(bucket < int(train_fraction * buckets), "train").otherwise("test"))


def kth_smallest_micros(values: DataFrame, column: str, k: int, buckets: int = 65_536,
                        bounds: tuple[int, int] | None = None) -> int:
    """Exact k-th smallest (1-based) of a long column by histogram narrowing.

    Each round counts the rows of the current range in at most ``buckets`` equal
    buckets (a grouped count, combined map-side), keeps the bucket holding the k-th
    value, and stops when buckets are one unit wide. Only bucket counts reach the
    driver, and a range of 10^14 microseconds takes three rounds.
    """
    x = F.col(column)
    lo, hi = bounds if bounds is not None else values.agg(F.min(x), F.max(x)).first()
    before = 0
    while True:
        width = max(1, -(-(hi - lo + 1) // buckets))
        in_range = values.where((x >= lo) & (x <= hi))
        bucket = F.floor((x - F.lit(lo)) / F.lit(width)).cast("long")
        counts = sorted((r[0], r[1]) for r in in_range.groupBy(bucket.alias("b")).count().collect())
        for b, n in counts:
            if before + n >= k:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            before += n
        if width == 1:
            return lo


def holdout_cutoff(df: DataFrame, time: str = "date_time", fraction: float = 0.1):
    """Smallest time c with at least ceil((1 - fraction) * n) non-NULL times at or before it.

    Exact, by bucketed narrowing over microseconds since the epoch, so no single
    task ever sorts all distinct times.
    """
    values = df.where(F.col(time).isNotNull()).select(micros_since_epoch(time).alias("__us"))
    # One narrow column, written once: every narrowing round scans it instead of
    # recomputing the input's plan.
    values = materialize(values, values.sparkSession, "holdout_cutoff_times")
    n, lo, hi = values.agg(F.count(F.lit(1)), F.min("__us"), F.max("__us")).first()
    if n == 0:
        return None
    keep = Fraction(1) - Fraction(str(fraction))
    k = -(-(keep.numerator * n) // keep.denominator)
    micros = kth_smallest_micros(values, "__us", k, bounds=(lo, hi))
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=micros)


def holdout_split(df: DataFrame, time: str = "date_time", fraction: float = 0.1, latest_year: bool = False) -> DataFrame:
    """'holdout' for rows after the cutoff, 'train' for the rest and for NULL times.

    With ``latest_year`` the rows of the last calendar year are held out instead of a fraction.
    """
    if latest_year:
        year = df.agg(F.year(F.max(time))).first()[0]
        return df.withColumn("split", F.when(F.year(time) == F.lit(year), "holdout").otherwise("train"))
    cutoff = holdout_cutoff(df, time, fraction)
    if cutoff is None:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn("split", F.when(F.col(time) > ntz_literal(cutoff), "holdout").otherwise("train"))


def keyed_features(df: DataFrame, key: str, feature: str) -> tuple[DataFrame, DataFrame]:
    """(features, conflicts): one value per key, and keys whose rows disagree.

    Equality treats NULL as NULL and NaN as NaN.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count(feature).alias("filled"),
        F.min(feature).alias("lo"), F.max(feature).alias("hi"),
    )
    consistent = (F.col("filled") == 0) | ((F.col("filled") == F.col("rows")) & (F.col("lo") == F.col("hi")))
    features = per_key.where(consistent).select(key, F.col("hi").alias(feature))
    conflicts = per_key.where(~consistent).select(key, "rows", F.col("lo").alias("min_value"),
                                                  F.col("hi").alias("max_value"))
    return features, conflicts


def lookup_features(df: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left join on the key: unmatched rows stay with NULL features.

    Both sides are fact-sized, so this is a shuffled join; adaptive execution splits
    a skewed key's partition.
    """
    return df.join(features, key, "left")


# Features that a revenue request does not carry.
ABSENT_FROM_REQUESTS = ["price_type", "flight", "promocode", "product_type"]


def requests_from_updates(updates: DataFrame) -> DataFrame:
    """Revenue requests: UPSERT rows with the network's features (missing ones NULL)."""
    present = {"year": F.col("year").cast("double"), "source": F.col("source"),
               "destination": F.col("destination"), "customer_type": F.col("customer_type"),
               "source_wind": plain_decimal("source_wind", "double", trim=True)}
    cols = [present.get(c, F.lit(None).cast("double" if c in NUMERIC_FEATURES else "string")).alias(c)
            for c in MODEL_FEATURES]
    return updates.where(F.col("op") == "UPSERT").select("batch_id", "id", *cols)


def mask_labels(df: DataFrame, cols, share: float = 0.2, seed: int = 17) -> DataFrame:
    """``df`` with all of ``cols`` set to NULL on a seeded share of its rows, chosen by id.

    A model trained on such rows also learns to predict where these labels are missing.
    """
    hidden = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1000)) < int(1000 * share)
    return df.select(*[F.when(~hidden, F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def next_year_features(df: DataFrame) -> DataFrame:
    """Rows shifted to next year, without revenue, date_time and data_category."""
    keep = [c for c in df.columns if c not in ("revenue", "date_time", "data_category")]
    return df.select(*[(F.col(c) + 1).cast("int").alias(c) if c == "year" else F.col(c) for c in keep])


def forecast_rows(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Next-year FORECAST rows: year + 1, date_time + 1 calendar year, revenue = prediction."""
    out = []
    for c in scored.columns:
        if c == prediction:
            continue
        if c == "year":
            out.append((F.col(c) + 1).cast("int").alias(c))
        elif c == "date_time":
            out.append(shift_calendar(c, years=1).alias(c))
        elif c == "data_category":
            out.append(F.lit("FORECAST").alias(c))
        elif c == "revenue":
            out.append(F.col(prediction).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return scored.select(*out)


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)
