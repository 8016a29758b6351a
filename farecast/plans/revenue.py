"""Ingest and consolidation jobs: landed tables, wide table, typed feed, consolidated table.

The ``*_SQL`` constants state what each job returns in plain SQL over the source
tables (registered as views under their own names); the tests compare the jobs
with them on DuckDB.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from farecast.operators.revenue import (
    discount_features as discount_view,
    feed_parse_failures as feed_parse_failure_counts,
    keep_category,
    monthly_revenue as monthly_revenue_by_scenario,
    type_revenue_feed,
    union_actuals,
)
from farecast.operators.star import star_denormalize
from farecast.plans.inputs import consolidated, typed_feed, wide_revenue
from farecast.session import materialize, register_table, write_parquet
from farecast.sources.schemas import WAREHOUSE_TABLES, WIDE_REVENUE
from farecast.sources.tables import read_source, read_sources

# Catalog names of the tables the refresh writes.
WIDE_TABLE = "wide_revenue"
FEED_TABLE = "revenue_feed_typed"
CONSOLIDATED_TABLE = "revenue_consolidated"
DISCOUNT_VIEW = "revenue_discount_features"

WIDE_REVENUE_SQL = """
SELECT f.id, f.data_category, f.data_source, f.year,
       sl.location_name AS source, dl.location_name AS destination,
       fl.description AS flight, pr.description AS price_type, pm.description AS promocode,
       ct.description AS customer_type, pd.description AS product_type,
       f.source_wind, f.destination_wind, f.source_humidity, f.destination_humidity,
       date_trunc('second', f.date) AS date_time, f.revenue, cu.description AS description
FROM fact_revenue f
JOIN dim_location sl ON f.source_id = sl.location_id
JOIN dim_location dl ON f.destination_id = dl.location_id
JOIN dim_customer_type ct ON f.customer_type_id = ct.id
JOIN dim_product pd ON f.product_type_id = pd.product_id
JOIN dim_flight fl ON f.flight_id = fl.flight_id
JOIN dim_price pr ON f.price_type_id = pr.price_id
JOIN dim_promotion pm ON f.promocode_id = pm.price_id
JOIN dim_currency cu ON f.currency_id = cu.currency_id
"""

_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"

TYPED_FEED_SQL = f"""
SELECT _c0 AS id, _c1 AS data_category, _c2 AS data_source,
       CASE WHEN regexp_matches(_c3, '^[+-]?[0-9]+$') THEN TRY_CAST(_c3 AS INTEGER) END AS year,
       _c4 AS source, _c5 AS destination, _c6 AS flight, _c7 AS price_type, _c8 AS promocode,
       _c9 AS customer_type, _c10 AS product_type,
       CASE WHEN regexp_matches(_c11, {_NUM}) THEN TRY_CAST(_c11 AS DOUBLE) END AS source_wind,
       CASE WHEN regexp_matches(_c12, {_NUM}) THEN TRY_CAST(_c12 AS DOUBLE) END AS destination_wind,
       CASE WHEN regexp_matches(_c13, {_NUM}) THEN TRY_CAST(_c13 AS DOUBLE) END AS source_humidity,
       CASE WHEN regexp_matches(_c14, {_NUM}) THEN TRY_CAST(_c14 AS DOUBLE) END AS destination_humidity,
       CASE WHEN regexp_matches(_c15, {_TS})
            THEN try_strptime(substr(_c15, 1, 19), '%Y-%m-%d %H:%M:%S') END AS date_time,
       CASE WHEN regexp_matches(_c16, {_NUM}) THEN TRY_CAST(_c16 AS DECIMAL(18,4)) END AS revenue,
       _c17 AS description
FROM revenue_feed
WHERE _c0 <> 'id'
"""

CONSOLIDATED_SQL = f"""
SELECT * FROM ({TYPED_FEED_SQL}) WHERE data_category = 'ACTUAL'
UNION ALL
SELECT * FROM ({WIDE_REVENUE_SQL}) WHERE data_category = 'ACTUAL'
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(month(date_time) AS INTEGER) AS month, year, data_category,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
FROM ({WIDE_REVENUE_SQL})
GROUP BY ALL
"""

ROW_COUNTS_SQL = f"""
SELECT 'build_revenue_table' AS table_name, count(*) AS row_count FROM ({WIDE_REVENUE_SQL})
UNION ALL SELECT 'read_revenue_feed', count(*) FROM ({TYPED_FEED_SQL})
UNION ALL SELECT 'consolidate_actuals', count(*) FROM ({CONSOLIDATED_SQL})
"""

LAND_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES
)

FILTER_SCENARIO_SQL = f"""
SELECT * FROM ({WIDE_REVENUE_SQL})
WHERE data_category IN ('ACTUAL', 'PLAN') AND date_time = TIMESTAMP '2021-01-12 06:00:00'
"""

PREVIEW_SQL = f"""
SELECT * FROM ({WIDE_REVENUE_SQL})
ORDER BY id, data_category, data_source, year, source, destination, flight, price_type,
         promocode, customer_type, product_type, source_wind, destination_wind,
         source_humidity, destination_humidity, date_time, revenue, description
LIMIT 50
"""

DISCOUNT_FEATURES_SQL = f"""
SELECT source, destination, flight, price_type,
       CAST(CASE WHEN price_type = 'DISCOUNT FARE' THEN revenue * CAST(0.05 AS DECIMAL(3,2)) END
            AS DECIMAL(22,6)) AS revenue_with_discount,
       promocode, customer_type, product_type, source_wind, destination_wind,
       source_humidity, destination_humidity, revenue AS revenue_without_discount
FROM ({CONSOLIDATED_SQL})
"""


ROUTE_MONTHLY_REVENUE_SQL = f"""
SELECT source, destination, year, CAST(month(date_time) AS INTEGER) AS month,
       count(*) AS transactions, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
FROM ({CONSOLIDATED_SQL})
GROUP BY ALL
"""

HUB_ROUTE_REVENUE_SQL = f"""
WITH moves AS (SELECT DISTINCT * EXCLUDE (flight) FROM ({CONSOLIDATED_SQL})),
ends AS (SELECT source AS label FROM moves
         UNION ALL SELECT destination FROM moves WHERE destination IS DISTINCT FROM source),
hub AS (SELECT label FROM ends WHERE label IS NOT NULL GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
routes AS (SELECT source, destination, CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
                  CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
                  coalesce(source = (SELECT label FROM hub), false) OR coalesce(destination = (SELECT label FROM hub), false) AS at_hub
           FROM moves GROUP BY ALL)
SELECT source, destination, year, month, revenue, at_hub,
       CAST(coalesce(sum(CASE WHEN at_hub THEN revenue END) OVER m, 0) AS DOUBLE) / nullif(CAST(sum(revenue) OVER m AS DOUBLE), 0) AS hub_share
FROM routes WINDOW m AS (PARTITION BY year, month)
"""

_INT = r"'^[+-]?[0-9]+$'"

# Typed feed columns: CSV position, accepted text shape, and the type it must cast to.
_FEED_CHECKS = [
    ("year", 3, _INT, "INTEGER"),
    ("source_wind", 11, _NUM, "DOUBLE"),
    ("destination_wind", 12, _NUM, "DOUBLE"),
    ("source_humidity", 13, _NUM, "DOUBLE"),
    ("destination_humidity", 14, _NUM, "DOUBLE"),
    ("date_time", 15, _TS, None),
    ("revenue", 16, _NUM, "DECIMAL(18,4)"),
]


def _parse_failure_sql(position: int, shape: str, cast: str | None) -> str:
    raw = f"_c{position}"
    if cast is None:
        parsed = f"try_strptime(substr({raw}, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    else:
        parsed = f"TRY_CAST({raw} AS {cast}) IS NOT NULL"
    return (f"CAST(count(*) FILTER (WHERE {raw} IS NOT NULL AND trim({raw}) <> '' "
            f"AND NOT (regexp_matches({raw}, {shape}) AND {parsed})) AS BIGINT)")


FEED_PARSE_FAILURES_SQL = "SELECT " + ", ".join(
    f"{_parse_failure_sql(pos, shape, cast)} AS {name}" for name, pos, shape, cast in _FEED_CHECKS
) + " FROM revenue_feed WHERE _c0 <> 'id'"


def land_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the fact and seven dimensions with declared schemas; landed row counts.

    Each table is read whole with its declared schema and written to a fresh
    location registered under the source's name. Counts come from the landed files
    and are checked against the source; any failure stops the run.
    """
    sources = {name: read_source(spark, tables_dir, name) for name in WAREHOUSE_TABLES}
    # The eight extracts are independent jobs; submitting them from driver threads
    # lets Spark run them side by side. Any failure propagates and stops the run.
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        futures = {name: pool.submit(write_parquet, df, spark, f"landed/{name}") for name, df in sources.items()}
        paths = {name: f.result() for name, f in futures.items()}
    counts = []
    for name, source in sources.items():
        register_table(spark, name, paths[name])
        landed = spark.read.schema(source.schema).parquet(paths[name])
        counts.append(landed.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    result = reduce(DataFrame.unionAll, counts)
    checked = materialize(result, spark, "landed/_row_counts")
    source_counts = reduce(DataFrame.unionAll, [
        read_source(spark, tables_dir, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("source_rows"))
        for n in WAREHOUSE_TABLES
    ])
    mismatched = checked.join(source_counts, "table_name").where("row_count != source_rows")
    if mismatched.limit(1).count():
        raise RuntimeError(f"landed row counts differ from the source: {mismatched.collect()}")
    return checked


def build_revenue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the fact to its seven dimensions into the wide table, write it, read it back."""
    wide = wide_revenue(spark, tables_dir)
    path = write_parquet(wide, spark, WIDE_TABLE)
    register_table(spark, WIDE_TABLE, path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def read_revenue_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the positional feed as text, drop its header, type it, write the feed table.

    The per-column count of non-empty cells that failed to parse is written beside
    the table as ``revenue_feed_parse_failures``.
    """
    raw = read_source(spark, tables_dir, "revenue_feed")
    failures_path = write_parquet(feed_parse_failure_counts(raw), spark, "revenue_feed_parse_failures")
    register_table(spark, "revenue_feed_parse_failures", failures_path)
    path = write_parquet(type_revenue_feed(raw), spark, FEED_TABLE)
    register_table(spark, FEED_TABLE, path)
    return spark.read.schema(WIDE_REVENUE).parquet(path)


def consolidate_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the ACTUAL rows of the typed feed and of the wide table; write it.

    Row counts of both inputs and of the output go to ``revenue_consolidated_counts``.
    """
    path = write_parquet(consolidated(spark, tables_dir), spark, CONSOLIDATED_TABLE)
    register_table(spark, CONSOLIDATED_TABLE, path)
    out = spark.read.schema(WIDE_REVENUE).parquet(path)
    register_table(spark, "revenue_consolidated_counts",
                   write_parquet(row_counts(spark, tables_dir), spark, "revenue_consolidated_counts"))
    return out


def _count_table(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))


def revenue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh in dependency order: raw, joined, typed feed, consolidated, view.

    Every step reads what the previous one wrote, so a failing step stops the
    refresh before anything downstream is replaced. Row counts of the written
    tables are stored as ``revenue_refresh_counts``.
    """
    land_warehouse_tables(spark, tables_dir)
    src = {name: spark.table(name) for name in WAREHOUSE_TABLES}
    wide_path = write_parquet(star_denormalize(src["fact_revenue"], src), spark, WIDE_TABLE)
    register_table(spark, WIDE_TABLE, wide_path)
    wide = spark.read.schema(WIDE_REVENUE).parquet(wide_path)
    feed = read_revenue_feed(spark, tables_dir)
    cons_path = write_parquet(union_actuals(feed, wide), spark, CONSOLIDATED_TABLE)
    register_table(spark, CONSOLIDATED_TABLE, cons_path)
    cons = spark.read.schema(WIDE_REVENUE).parquet(cons_path)
    discount_view(cons).createOrReplaceTempView(DISCOUNT_VIEW)
    counts = reduce(DataFrame.unionAll, [
        _count_table(wide, "build_revenue_table"),
        _count_table(feed, "read_revenue_feed"),
        _count_table(cons, "consolidate_actuals"),
    ])
    register_table(spark, "revenue_refresh_counts", write_parquet(counts, spark, "revenue_refresh_counts"))
    return cons


def discount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the 13-column discount view over the consolidated rows and return it."""
    discount_view(consolidated(spark, tables_dir)).createOrReplaceTempView(DISCOUNT_VIEW)
    return spark.table(DISCOUNT_VIEW)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue by month, year and scenario over the wide table."""
    return monthly_revenue_by_scenario(wide_revenue(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the wide table, the typed feed and the consolidated table."""
    wide = wide_revenue(spark, tables_dir)
    feed = typed_feed(spark, tables_dir)
    both = reduce(DataFrame.unionAll, [
        wide.select(F.lit("build_revenue_table").alias("t"), "data_category"),
        feed.select(F.lit("read_revenue_feed").alias("t"), "data_category"),
    ])
    # One scan of each input: totals per table plus the ACTUAL rows that form the union.
    per_table = both.groupBy("t").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("data_category") == "ACTUAL").alias("actual")
    )
    stacked = per_table.select(
        F.explode(F.array(
            F.struct(F.col("t").alias("table_name"), F.col("n").alias("row_count")),
            F.struct(F.lit("consolidate_actuals").alias("table_name"), F.col("actual").alias("row_count")),
        )).alias("r")
    ).select("r.*")
    return stacked.groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def route_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTUAL transactions and exact revenue per route, year and month.

    The monthly revenue each route earns is what an operate-or-cancel review of a
    flight looks at; the hub's routes dominate, and the aggregation combines map-side
    before the shuffle.
    """
    cons = consolidated(spark, tables_dir)
    return cons.groupBy("source", "destination", "year", F.month("date_time").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"))


def hub_route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTUAL revenue per route and month, with the hub airport's share of each month.

    The hub is the airport on the most rows. Rows that differ only in the flight label
    count once, so a renumbered flight adds no revenue.
    """
    moves = materialize(consolidated(spark, tables_dir).drop("flight").distinct(), spark, "route_moves")
    ends = moves.select(F.explode(F.array_distinct(F.array("source", "destination"))).alias("label")).dropna()
    hub = ends.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    is_hub = lambda c: F.coalesce(F.col(c) == F.lit(hub["label"] if hub else None), F.lit(False))
    routes = (moves.groupBy("source", "destination", F.year("date_time").alias("year"), F.month("date_time").alias("month"))
              .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
              .withColumn("at_hub", is_hub("source") | is_hub("destination")))
    month = Window.partitionBy("year", "month")
    total = F.sum("revenue").over(month).cast("double")
    at_hub = F.coalesce(F.sum(F.when(F.col("at_hub"), F.col("revenue"))).over(month).cast("double"), F.lit(0.0))
    return routes.withColumn("hub_share", F.when(total != 0, at_hub / total))


def feed_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column of the feed, how many non-empty cells could not be parsed."""
    return feed_parse_failure_counts(read_source(spark, tables_dir, "revenue_feed"))


def filter_scenario(spark: SparkSession, tables_dir: str,
                    at: str = "2021-01-12 06:00:00", categories=("ACTUAL", "PLAN")) -> DataFrame:
    """ACTUAL and PLAN rows of the wide table departing at one time (to the second).

    The same predicate is stated on the raw fact columns before the joins
    (date within [at, at + 1 s)), so the Parquet scan skips row groups by their
    min/max statistics instead of joining the whole fact first.
    """
    when = F.lit(at).cast("timestamp_ntz")
    src = read_sources(spark, tables_dir, WAREHOUSE_TABLES)
    fact = keep_category(src["fact_revenue"], categories).where(
        (F.col("date") >= when) & (F.col("date") < when + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))))
    wide = star_denormalize(fact, src)
    return keep_category(wide, categories).where(F.col("date_time") == when)


def preview(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """First ``n`` wide rows sorted by all columns (a top-k, not a full sort)."""
    wide = wide_revenue(spark, tables_dir)
    return wide.orderBy(*[F.col(c).asc_nulls_last() for c in wide.columns]).limit(n)


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and Spark SQL types of the written wide table, in order."""
    written = build_revenue_table(spark, tables_dir)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(written.schema.fields)]
    schema = StructType([
        StructField("ordinal", IntegerType()), StructField("col_name", StringType()),
        StructField("data_type", StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fact row's id with the path of the file it was read from."""
    fact = read_source(spark, tables_dir, "fact_revenue")
    return fact.select("id", F.col("_metadata.file_path").alias("file_path"))


