"""Hand-built inputs with odd rows: NULL keys, orphans, repeats, clamped dates, unseen labels."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farecast.functions.calendar import shift_calendar, truncate_to_second
from farecast.operators import dedup, features, layout, pricing, revenue, series, star
from farecast.sources import payloads
from farecast.sources.schemas import API_RESPONSES, SOCIAL_POSTS, WIDE_REVENUE
from farecast.streaming import posts


def test_star_drops_null_and_orphan_keys(spark):
    fact_cols = ["source_id", "destination_id", "customer_type_id", "product_type_id", "flight_id",
                 "price_type_id", "promocode_id", "currency_id"]
    base = {c: 1 for c in fact_cols}
    rows = [dict(base, id="ok"), dict(base, id="orphan", flight_id=99), dict(base, id="nullkey", currency_id=None)]
    fact = spark.createDataFrame(
        [(r["id"], "ACTUAL", "W", 2021, dt.datetime(2021, 1, 1, 6, 0, 0, 500000), 1.0, 2.0, 3.0, 4.0, None,
          *[r[c] for c in fact_cols]) for r in rows],
        "id string, data_category string, data_source string, year int, date timestamp_ntz, "
        "source_wind double, destination_wind double, source_humidity double, destination_humidity double, "
        "revenue decimal(18,4), " + ", ".join(f"{c} bigint" for c in fact_cols))
    def one(k, v):
        return spark.createDataFrame([(1, "L")], f"{k} bigint, {v} string")

    dims = {
        "dim_location": one("location_id", "location_name"), "dim_customer_type": one("id", "description"),
        "dim_product": one("product_id", "description"), "dim_flight": one("flight_id", "description"),
        "dim_price": one("price_id", "description"), "dim_promotion": one("price_id", "description"),
        "dim_currency": one("currency_id", "description"),
    }
    out = star.star_denormalize(fact, dims).collect()
    assert [r["id"] for r in out] == ["ok"]
    assert out[0]["date_time"] == dt.datetime(2021, 1, 1, 6, 0, 0)


def test_feed_header_dropped_and_leading_zeros_kept(spark):
    header = ["id", "data_category"] + [f"h{i}" for i in range(16)]
    line = ["00000001", "ACTUAL", "CSV", "2021", "A", "B", "F", "P", "X", "C", "E", "n/a", "1,234.50", "NaN",
            "-", "2021-01-12 06:00:00.000", "12.5", "USD"]
    plan = ["00000002", "PLAN"] + line[2:]
    raw = spark.createDataFrame([header, line, plan], ", ".join(f"_c{i} string" for i in range(18)))
    typed = revenue.type_revenue_feed(raw)
    acts = revenue.union_actuals(typed).collect()
    assert len(acts) == 1 and acts[0]["id"] == "00000001"
    r = acts[0]
    assert r["source_wind"] is None and r["destination_wind"] is None and r["source_humidity"] is None
    assert r["date_time"] == dt.datetime(2021, 1, 12, 6) and float(r["revenue"]) == 12.5


def test_discount_amount_only_for_discount_fares(spark):
    df = spark.createDataFrame([("DISCOUNT FARE", 200), ("FULL FARE", 200)],
                               "price_type string, revenue int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("price_type", "revenue")
          else F.col(f.name).cast(f.dataType) for f in WIDE_REVENUE.fields])
    got = [r["revenue_with_discount"] for r in revenue.discount_features(df).collect()]
    assert sorted(got, key=lambda v: v is None) == [10, None]


def test_distinct_and_drop_all_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v int")
    assert sorted(r.v for r in dedup.distinct_rows(df).collect() if r.v is not None) == [1, 2]
    assert dedup.distinct_rows(df).count() == 3
    assert [r.v for r in dedup.drop_all_duplicates(df).collect()] == [2]


def test_nan_rows_compare_equal(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (1.0,)], "v double")
    assert dedup.drop_all_duplicates(df).count() == 1


def test_equal_multisets_move_digests_only(spark, monkeypatch):
    schema = "a string, b string, n double"
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    rows = [("x", None, float("nan")), (None, "x", 1.0), (None, "x", 1.0), ("", None, None)]
    # Whole rows are only compared to list what differs.
    monkeypatch.setattr(dedup, "multiset_difference", lambda *_: pytest.fail("whole rows were shuffled"))
    assert dedup.multisets_equal(frame(*rows), frame(*reversed(rows)))
    for other in (rows[:3], [*rows, rows[0]], [("x", None, float("nan")), *rows[1:3], (None, None, None)],
                  [(None, "x", float("nan")), *rows[1:]]):
        assert not dedup.multisets_equal(frame(*rows), frame(*other))


def test_panel_mean(spark):
    t = dt.datetime(2021, 1, 1, 6)
    df = spark.createDataFrame([("A", "B", t, 10.0), ("A", "B", t, 30.0)],
                               "customer_type string, product_type string, date_time timestamp_ntz, revenue double")
    assert series.build_panel(df).first()["y"] == 20.0


def test_weather_override_last_reading_wins(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    rows = spark.createDataFrame([("H", t1, 1.0), ("H", t2, 2.0)], "source string, date_time timestamp_ntz, source_wind double")
    fetched = dt.datetime(2022, 1, 1)
    readings = spark.createDataFrame([(1, 0, "H", fetched, t1, 5.0), (1, 1, "H", fetched, t1, 7.0)],
                                     "response_id bigint, position int, city string, fetched_at timestamp_ntz, "
                                     "date_time timestamp_ntz, source_wind double")
    out = sorted((r["date_time"], r["source_wind"]) for r in pricing.weather_override(rows, readings).collect())
    assert out == [(t1, 7.0), (t2, 2.0)]


def test_calendar_shift_clamps(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 6),), (dt.datetime(2021, 7, 30, 6),)], "t timestamp_ntz")
    got = df.select(shift_calendar("t", years=1).alias("a"),
                    shift_calendar(shift_calendar("t", months=-5), years=-1).alias("b")).collect()
    assert got[0]["a"] == dt.datetime(2021, 2, 28, 6)
    assert got[1]["b"] == dt.datetime(2020, 2, 28, 6)


def test_truncate_to_second_keeps_ntz(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30, 5, 999999),)], "t timestamp_ntz")
    out = df.select(truncate_to_second("t").alias("s"))
    assert out.schema["s"].dataType.simpleString() == "timestamp_ntz"
    assert out.first()["s"] == dt.datetime(2021, 3, 14, 2, 30, 5)


def test_fare_payload_with_empty_slice_and_bad_bodies(spark):
    body = '{"pricedItinerary": [{"numSeats": 2, "pricingInfo": {"ticketingAirline": "QQ", "totalFare": 150.0}, "slice": []}, {"pricingInfo": null, "slice": [{"uniqueSliceId": "SL1"}]}]}'
    rows = [
        (1, "flights/search", "AAA", "BBB", dt.date(2022, 1, 1), dt.datetime(2022, 1, 1), 200, body),
        (2, "flights/search", "AAA", "BBB", dt.date(2022, 1, 1), dt.datetime(2022, 1, 1), 200, body[:40]),
        (3, "flights/search", "AAA", "BBB", dt.date(2022, 1, 1), dt.datetime(2022, 1, 1), 500, None),
    ]
    checked = payloads.fare_responses(spark.createDataFrame(rows, API_RESPONSES))
    fares = payloads.flatten_fares(checked).collect()
    assert len(fares) == 2
    by_airline = {r["Airline"]: r for r in fares}
    assert by_airline["QQ"]["FlightId"] is None and by_airline[None]["FlightId"] == "SL1"
    assert sorted(r["response_id"] for r in payloads.quarantined(checked).collect()) == [2, 3]


def test_fare_rank_shares_ties(spark):
    rows = [("A", "B", dt.date(2022, 1, 1), 200.0), ("A", "B", dt.date(2022, 1, 1), 200.0),
            ("A", "B", dt.date(2022, 1, 1), 300.0), ("A", "B", dt.date(2022, 1, 1), 50.0),
            (None, "B", dt.date(2022, 1, 1), 120.0)]
    df = spark.createDataFrame(rows, "SourceLocation string, DestinationLocation string, DepartureDate date, "
                                     "SingleTicketPrice_in_USD double")
    got = sorted((r["SourceLocation"] or "", r["SingleTicketPrice_in_USD"], r["price_rank"])
                 for r in pricing.fare_search(df, 100, 1000).collect())
    assert got == [("", 120.0, 1), ("A", 200.0, 1), ("A", 200.0, 1), ("A", 300.0, 3)]


def test_codebook_order_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("B",), ("a",), (None,)], "source string")
    book = features.fit_codebook(train, ["source"])
    assert {r["label"]: r["code"] for r in book.collect()} == {"B": 0, "a": 1, "b": 2}
    new = spark.createDataFrame([("c",), (None,), ("a",)], "source string")
    assert sorted(r["source"] for r in features.encode_labels(new, book, ["source"]).collect()) == [-1, -1, 1]


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    stats = features.scaler_params(features.fit_scaler(df, ["x", "k"]))
    out = sorted(r["x"] for r in features.apply_scaler(df, stats, ["x", "k"]).collect())
    assert [round(v, 4) for v in out] == [-1.2247, 0.0, 1.2247]
    assert {r["k"] for r in features.apply_scaler(df, stats, ["x", "k"]).collect()} == {0.0}


def test_hash_split_is_stable(spark):
    ids = spark.range(4000).select(F.col("id").cast("string").alias("id"))
    a = features.hash_split(ids.repartition(3), "id").collect()
    b = features.hash_split(ids.repartition(7), "id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert abs(share - 0.75) <= max(0.01, 2 / math.sqrt(len(a)))


def test_compact_files_exact_sizes(spark, tmp_path):
    df = spark.range(0, 2500, numPartitions=5)
    path = str(tmp_path / "compacted")
    assert layout.compact_files(df, path, 1000) == 3
    sizes = sorted(r["file_rows"] for r in layout.file_stats(spark, path, df.schema, "id", "id").collect())
    assert sizes == [500, 1000, 1000]
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(2500))


def test_cluster_by_laws(spark, tmp_path):
    vals = ["a", "b", "c", "d", None, "e", "f"] * 30
    df = spark.createDataFrame([(v,) for v in vals], "k string").repartition(4)
    path = str(tmp_path / "clustered")
    layout.cluster_by(df, path, "k", 3)
    stats = layout.file_stats(spark, path, df.schema, "k", "k").collect()
    assert len(stats) <= 3 and sum(r["file_rows"] for r in stats) == len(vals)
    ranges = sorted((r["min_k"], r["max_k"]) for r in stats if r["min_k"] is not None)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    files = spark.read.parquet(path).where("k IS NULL").select(F.col("_metadata.file_path")).distinct()
    assert files.count() == 1


def test_cluster_by_spreads_a_frequent_value(spark, tmp_path):
    df = spark.range(8000).selectExpr("id", "CASE WHEN id % 4 = 0 THEN 'rare' || id % 3 ELSE 'frequent' END AS k")
    path = str(tmp_path / "spread")
    layout.cluster_by(df, path, "k", 8)
    sizes = [r["file_rows"] for r in layout.file_stats(spark, path, df.schema, "k", "k").collect()]
    assert len(sizes) == 8 and max(sizes) < 2000


@pytest.mark.parametrize("text,hit", [
    ("Going #Travel.", True), ("#flight now", True), ("love #traveller", False), ("#flights", False),
    ("x#travel", False), ("#TRAVEL_", False), ("é #travel", True),
])
def test_tag_pattern(spark, text, hit):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.where(F.col("t").rlike(posts.tag_pattern())).count() == int(hit)


def test_truncated_post_uses_full_text(spark):
    # Posts made up for this test.
    rows = [
        (1, ("u1", "here"), "so tired …", True, ("so tired #Travel",), dt.datetime(2022, 1, 1), "en", dt.datetime(2022, 1, 1)),
        (2, ("u2", None), "off #traveller", False, None, dt.datetime(2022, 1, 1), "en", dt.datetime(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, SOCIAL_POSTS)
    got = posts.keyword_filter(df).collect()
    assert [(r["post_id"], r["full_text"]) for r in got] == [(1, "so tired #Travel")]


def test_expand_counts_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1)], "k string, n long")
    out = dedup.expand_counts(df, "n", chunk=3).drop("n")
    assert sorted(r.k for r in out.collect()) == ["a"] * 7 + ["b"]
