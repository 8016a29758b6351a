"""Feature jobs: codebook, scaler, splits, feature table, training set, request prep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.operators import features as ops
from farecast.operators import layout
from farecast.plans.inputs import ID_PARTS, TREE_COLUMNS, consolidated, rows_and_features_by_id, training_rows
from farecast.plans.revenue import CONSOLIDATED_SQL
from farecast.plans.series import DROP_ALL_DUPLICATES_SQL
from farecast.session import materialize, register_table, write_parquet
from farecast.sources.tables import read_source

CODEBOOK_TABLE = "revenue_codebook"
SCALER_TABLE = "revenue_scaler"
FEATURE_TABLE = "source_humidity_features"

ORDINAL_ENCODE_SQL = f"""
WITH t AS ({DROP_ALL_DUPLICATES_SQL}), s AS (
  {" UNION ".join(f"SELECT '{c}' AS column_name, {c} AS label FROM t" for c in ops.LABEL_COLUMNS)}
)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
FROM s WHERE label IS NOT NULL
"""


def _encoded_sql(rows_sql: str, codebook_sql: str) -> str:
    """SQL of the ten features as doubles, labels replaced by codes (-1 if absent)."""
    joins, cols = [], []
    for i, c in enumerate(ops.MODEL_FEATURES):
        if c in ops.NUMERIC_FEATURES:
            v = f"CAST(r.{c} AS DOUBLE)"
            cols.append(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {c}")
        else:
            joins.append(f"LEFT JOIN cb c{i} ON c{i}.column_name = '{c}' AND c{i}.label = r.{c}")
            cols.append(f"CAST(coalesce(c{i}.code, -1) AS DOUBLE) AS {c}")
    return (f"SELECT r.*, {', '.join(cols)} FROM ({rows_sql}) r " + " ".join(joins)).replace(
        "SELECT r.*, ", "SELECT r.* EXCLUDE (" + ", ".join(ops.MODEL_FEATURES) + "), ", 1)


STANDARDIZE_SQL = f"""
WITH cb AS ({ORDINAL_ENCODE_SQL}), enc AS ({_encoded_sql(DROP_ALL_DUPLICATES_SQL, "cb")})
{" UNION ALL ".join(f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM enc"
                    for c in ops.MODEL_FEATURES)}
"""

_REQUESTS_SQL = """
SELECT batch_id, id, CAST(year AS DOUBLE) AS year, source, destination,
       CAST(NULL AS VARCHAR) AS price_type, CAST(NULL AS VARCHAR) AS flight,
       CAST(NULL AS VARCHAR) AS promocode, CAST(NULL AS VARCHAR) AS product_type, customer_type,
       CASE WHEN regexp_matches(trim(source_wind), '^[+-]?[0-9]+(\\.[0-9]+)?$')
            THEN TRY_CAST(trim(source_wind) AS DOUBLE) END AS source_wind,
       CAST(NULL AS DOUBLE) AS destination_wind
FROM revenue_updates WHERE op = 'UPSERT'
"""

PREPARE_REQUESTS_SQL = f"""
WITH cb AS ({ORDINAL_ENCODE_SQL}), st AS ({STANDARDIZE_SQL}),
enc AS ({_encoded_sql(_REQUESTS_SQL, "cb")})
SELECT batch_id, id, {", ".join(
    f"(SELECT CASE WHEN enc.{c} IS NULL THEN NULL WHEN st.std = 0 THEN 0.0 "
    f"ELSE (enc.{c} - st.mean) / st.std END FROM st WHERE st.feature = '{c}') AS {c}"
    for c in ops.MODEL_FEATURES)}
FROM enc
"""

NEXT_YEAR_FEATURES_SQL = f"""
SELECT id, data_source, CAST(year + 1 AS INTEGER) AS year, source, destination, flight, price_type,
       promocode, customer_type, product_type, source_wind, destination_wind, source_humidity,
       destination_humidity, description
FROM ({DROP_ALL_DUPLICATES_SQL})
"""

HOLDOUT_SPLIT_SQL = f"""
WITH t AS ({DROP_ALL_DUPLICATES_SQL}),
c AS (SELECT date_time, count(*) AS n FROM t WHERE date_time IS NOT NULL GROUP BY date_time),
r AS (SELECT date_time, sum(n) OVER (ORDER BY date_time) AS cum, sum(n) OVER () AS total FROM c),
cut AS (SELECT min(date_time) AS c FROM r WHERE cum >= ceil(total * CAST(0.9 AS DECIMAL(10,6))))
SELECT id, date_time, CASE WHEN date_time > (SELECT c FROM cut) THEN 'holdout' ELSE 'train' END AS split
FROM t
"""

FEATURE_TABLE_SQL = f"""
SELECT id, hi AS source_humidity FROM (
  SELECT id, count(*) AS n, count(source_humidity) AS filled,
         min(source_humidity) AS lo, max(source_humidity) AS hi
  FROM ({CONSOLIDATED_SQL}) GROUP BY id
) WHERE filled = 0 OR (filled = n AND lo = hi)
"""

TRAINING_SET_SQL = f"""
SELECT t.destination_humidity, t.revenue, f.source_humidity
FROM ({CONSOLIDATED_SQL}) t LEFT JOIN ({FEATURE_TABLE_SQL}) f ON t.id = f.id
"""

FORECAST_ROWS_SQL = f"""
SELECT id, 'FORECAST' AS data_category, data_source, CAST(year + 1 AS INTEGER) AS year, source,
       destination, flight, price_type, promocode, customer_type, product_type, source_wind,
       destination_wind, source_humidity, destination_humidity,
       date_time + INTERVAL 1 YEAR AS date_time, CAST(revenue AS DOUBLE) AS revenue, description
FROM ({DROP_ALL_DUPLICATES_SQL})
"""


def stored_codebook(spark: SparkSession, rows: DataFrame, name: str = CODEBOOK_TABLE) -> DataFrame:
    """Fit the codebook once, store it as a table, and return the stored copy.

    Every later encoding joins the small stored table instead of recomputing the
    distinct labels of the training rows.
    """
    register_table(spark, name, write_parquet(ops.fit_codebook(rows), spark, name))
    return spark.table(name)


def fitted_scaler(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    labels = [c for c in ops.MODEL_FEATURES if c not in ops.NUMERIC_FEATURES]
    encoded = ops.numeric_features(ops.encode_labels(rows, codebook, labels))
    return ops.fit_scaler(encoded)


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codebook of the eight label columns over the training rows, stored for scoring."""
    return stored_codebook(spark, training_rows(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the ten encoded features, stored for scoring."""
    rows = training_rows(spark, tables_dir)
    codebook = stored_codebook(spark, rows)
    path = write_parquet(fitted_scaler(rows, codebook), spark, SCALER_TABLE)
    register_table(spark, SCALER_TABLE, path)
    return spark.table(SCALER_TABLE)


def next_year_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.next_year_features(training_rows(spark, tables_dir))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-123, 75/25 split of the distinct consolidated ids by a hash of the id."""
    ids = consolidated(spark, tables_dir).select("id").distinct()
    return ops.hash_split(ids, "id", seed=123)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest tenth of the training rows by departure time held out."""
    return ops.holdout_split(training_rows(spark, tables_dir)).select("id", "date_time", "split")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source humidity per id; conflicting ids are written aside, the rest overwrite the table.

    Key uniqueness is checked before the name points at the new files (the old ones stay
    for readers that still hold them).
    """
    rows = materialize(consolidated(spark, tables_dir).select("id", "source_humidity"), spark, f"{FEATURE_TABLE}_rows")
    features, conflicts = ops.keyed_features(rows, "id", "source_humidity")
    path = write_parquet(features, spark, FEATURE_TABLE)
    if not spark.read.schema(features.schema).parquet(path).groupBy("id").count().where("count > 1").isEmpty():
        raise RuntimeError("feature table key id is not unique")
    register_table(spark, f"{FEATURE_TABLE}_conflicts", write_parquet(conflicts, spark, f"{FEATURE_TABLE}_conflicts"))
    register_table(spark, FEATURE_TABLE, path)
    return spark.table(FEATURE_TABLE)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows with source humidity looked up by id; the key is dropped."""
    rows, features = rows_and_features_by_id(spark, tables_dir, columns=TREE_COLUMNS)
    labels = rows.select("id", "destination_humidity", "revenue")
    return ops.lookup_features(labels, features, "id").drop("id")


def colocate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store revenue rows and their features parted alike by id; ids and rows of either table per part."""
    rows, features = (df.withColumn("part", layout.part_number()) for df in rows_and_features_by_id(spark, tables_dir))
    held = rows.groupBy("part").agg(F.countDistinct("id").alias("ids"), F.count(F.lit(1)).alias("revenue_rows"))
    known = features.groupBy("part").agg(F.count(F.lit(1)).alias("feature_rows"))
    parts = spark.range(ID_PARTS).select(F.col("id").cast("int").alias("part"))
    return parts.join(held, "part", "left").join(known, "part", "left").na.fill(0)


def prepare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPSERT requests encoded and scaled with the training codebook and statistics."""
    rows = training_rows(spark, tables_dir)
    codebook = stored_codebook(spark, rows)
    params = ops.scaler_params(fitted_scaler(rows, codebook))
    requests = ops.requests_from_updates(read_source(spark, tables_dir, "revenue_updates"))
    return ops.prepare_features(requests, codebook, params).select("batch_id", "id", *ops.MODEL_FEATURES)


def forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows turned into next-year FORECAST rows, each scored by its own revenue."""
    rows = training_rows(spark, tables_dir)
    return ops.forecast_rows(rows.withColumn("prediction", F.col("revenue").cast("double")))
