"""Versioned-table jobs against a sequential batch-by-batch replay, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from farecast.operators import changes as chg
from farecast.operators.dedup import expand_counts, multiset_difference, multisets_equal
from farecast.plans import upkeep
from farecast.plans.inputs import typed_feed
from tests.oracle import _rows
from tests.replay import replay


def _distinct(rows, cols):
    seen, out = set(), []
    for r in rows:
        k = tuple("NaN" if isinstance(r[c], float) and r[c] != r[c] else r[c] for c in cols)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


@pytest.fixture(scope="module")
def feed_and_updates(spark, tiny_dir):
    feed = typed_feed(spark, tiny_dir)
    cols = feed.columns
    base = [r.asDict() for r in feed.collect()]
    updates = spark.read.parquet(f"{tiny_dir}/revenue_updates.parquet").toPandas()
    return cols, base, updates


def test_apply_change_batches_equals_replay(spark, tiny_dir, feed_and_updates):
    cols, base, updates = feed_and_updates
    rows, _ = replay(base, updates, cols)
    got = upkeep.apply_change_batches(spark, tiny_dir).collect()
    assert _rows([tuple(r[c] for c in cols) for r in rows]) == _rows([tuple(r) for r in got])


@pytest.mark.parametrize("version", [0, 1, 6, 12])
def test_snapshot_equals_replay(spark, tiny_dir, feed_and_updates, version):
    cols, base, updates = feed_and_updates
    rows, _ = replay(_distinct(base, cols), updates, cols, upto=version)
    got = upkeep.snapshot_as_of(spark, tiny_dir, version).collect()
    assert _rows([tuple(r[c] for c in cols) for r in rows]) == _rows([tuple(r) for r in got])


def test_change_history_equals_replay(spark, tiny_dir, feed_and_updates):
    cols, base, updates = feed_and_updates
    dist = _distinct(base, cols)
    _, history = replay(dist, updates, cols)
    got = {r["version"]: r for r in upkeep.change_history(spark, tiny_dir).collect()}
    assert got[0]["rows_inserted"] == len(dist) and got[0]["changed_at"] is None
    for b, (ins, upd, dele) in history.items():
        assert (got[b]["rows_inserted"], got[b]["rows_updated"], got[b]["rows_deleted"]) == (ins, upd, dele)


def test_restore_diff_takes_current_back(spark, tiny_dir):
    actions = upkeep.restore_version(spark, tiny_dir, 0)
    current = upkeep.versioned_snapshot(spark, tiny_dir, upkeep._top_version(spark, tiny_dir))
    target = upkeep.versioned_snapshot(spark, tiny_dir, 0)
    deletes = actions.where("action = 'delete'").drop("action")
    inserts = actions.where("action = 'insert'").drop("action")
    remaining = expand_counts(multiset_difference(current, deletes).where("__net > 0"), "__net")
    restored = remaining.drop("__net").unionByName(inserts)
    assert multisets_equal(restored, target)


def test_copy_equals_snapshot(spark, tiny_dir):
    assert multisets_equal(upkeep.copy_table(spark, tiny_dir, 6), upkeep.snapshot_as_of(spark, tiny_dir, 6))


def test_versions_out_of_range_are_refused(spark, tiny_dir):
    with pytest.raises(upkeep.VersionUnavailable):
        upkeep.versioned_snapshot(spark, tiny_dir, 10_000)


def _base(spark):
    schema = "id string, data_category string, year int, source string, destination string, " \
             "customer_type string, source_wind double, revenue double"
    return spark.createDataFrame([("a", "ACTUAL", 2020, "X", "Y", "C", 1.0, 9.0)], schema)


def _updates(spark, rows):
    schema = "batch_id bigint, id string, op string, data_category string, year int, source string, " \
             "destination string, customer_type string, source_wind string, changed_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_upsert_sets_nulls_and_inserts(spark):
    t = dt.datetime(2022, 7, 1)
    upd = _updates(spark, [
        (1, "a", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", None, t),
        (1, "b", "UPSERT", "PLAN", 2021, "P", "Q", "D", " 2 ", t),
    ])
    out = chg.apply_changes(_base(spark), chg.effective_changes(chg.typed_updates(upd)))
    got = {r["id"]: (r["source_wind"], r["revenue"]) for r in out.collect()}
    assert got == {"a": (None, 9.0), "b": (2.0, None)}
    again = chg.apply_changes(out, chg.effective_changes(chg.typed_updates(upd)))
    assert multisets_equal(again, out)


def test_versions_insert_update_delete(spark):
    t = dt.datetime(2022, 7, 1)
    upd = _updates(spark, [
        (1, "n", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", "1", t),
        (2, "n", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", "2", t + dt.timedelta(days=3)),
        (3, "n", "DELETE", None, None, None, None, None, None, t + dt.timedelta(days=6)),
    ])
    eff = chg.effective_changes(chg.typed_updates(upd))
    base = _base(spark).where("id = 'none'")
    winds = [[r["source_wind"] for r in chg.apply_changes(base, eff, v).collect()] for v in (1, 2, 3)]
    assert winds == [[1.0], [2.0], []]


def test_repeated_delivery_is_one_change(spark):
    t = dt.datetime(2022, 7, 1)
    row = (1, "a", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", "1", t)
    eff = chg.effective_changes(chg.typed_updates(_updates(spark, [row, row])))
    assert eff.count() == 1


def test_tied_latest_change_fails(spark):
    t = dt.datetime(2022, 7, 1)
    upd = _updates(spark, [
        (1, "a", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", "1", t),
        (1, "a", "UPSERT", "ACTUAL", 2020, "X", "Y", "C", "2", t),
    ])
    with pytest.raises(chg.AmbiguousChange):
        chg.effective_changes(chg.typed_updates(upd))


def test_prune_keeps_rows_superseded_after_cutoff(spark):
    rows = pd.DataFrame({
        "id": ["a", "a", "a"], "version": [0, 1, 2], "op": ["INSERT", "UPSERT", "UPSERT"],
        "changed_at": [None, dt.datetime(2022, 7, 1), dt.datetime(2022, 7, 20)],
    })
    log = spark.createDataFrame(rows, "id string, version bigint, op string, changed_at timestamp_ntz")
    kept = chg.prune_history(log, dt.datetime(2022, 7, 10))
    assert sorted(r["version"] for r in kept.collect()) == [1, 2]


def test_pruned_versions_are_refused_afterwards(spark, tiny_dir):
    upkeep.prune_history(spark, tiny_dir)
    kept_from = upkeep.version_record(spark, tiny_dir, upkeep.PRUNED)["retained_from"]
    top = upkeep._top_version(spark, tiny_dir)
    assert 0 < kept_from <= top
    assert multisets_equal(upkeep.snapshot_as_of(spark, tiny_dir, top, upkeep.PRUNED), upkeep.snapshot_as_of(spark, tiny_dir, top))
    with pytest.raises(upkeep.VersionUnavailable, match="pruned"):
        upkeep.snapshot_as_of(spark, tiny_dir, kept_from - 1, upkeep.PRUNED)
    assert upkeep.snapshot_as_of(spark, tiny_dir, 0).count() > 0


def test_a_restore_is_a_new_version(spark, tiny_dir):
    upkeep.restore_version(spark, tiny_dir, 3)
    added = upkeep._top_version(spark, tiny_dir) + 1
    assert multisets_equal(upkeep.snapshot_as_of(spark, tiny_dir, added, upkeep.RESTORED), upkeep.snapshot_as_of(spark, tiny_dir, 3))
    with pytest.raises(upkeep.VersionUnavailable):
        upkeep.snapshot_as_of(spark, tiny_dir, added)


def test_append_enforced_rejects_text_wind(spark, tiny_dir):
    rows = {r["attempt"]: r for r in upkeep.append_enforced(spark, tiny_dir).collect()}
    assert not rows["as_sent"]["accepted"] and rows["as_sent"]["rows_appended"] == 0
    assert rows["parsed"]["accepted"]
    assert rows["parsed"]["target_rows"] == rows["as_sent"]["target_rows"] + rows["parsed"]["rows_appended"]


def test_append_evolving_widens(spark, tiny_dir):
    out = upkeep.append_evolving(spark, tiny_dir)
    assert out.columns[-2:] == ["op", "changed_at"]
    assert out.where("op IS NULL").count() == typed_feed(spark, tiny_dir).count()


def test_apply_change_batches_equals_replay_on_odd_rows(spark, odd_dir):
    feed = typed_feed(spark, odd_dir)
    cols = feed.columns
    updates = spark.read.parquet(f"{odd_dir}/revenue_updates.parquet").toPandas()
    rows, _ = replay([r.asDict() for r in feed.collect()], updates, cols)
    got = upkeep.apply_change_batches(spark, odd_dir).collect()
    assert _rows([tuple(r[c] for c in cols) for r in rows]) == _rows([tuple(r) for r in got])
