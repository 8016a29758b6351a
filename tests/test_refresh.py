"""Parts taken in one by one make the same tables as a full refresh, and only new parts are read."""

from pyspark.sql import functions as F

from farecast.operators.dedup import multisets_equal
from farecast.plans import refresh
from farecast.plans.inputs import consolidated, wide_revenue
from farecast.sources.tables import read_source


def test_parts_add_up_to_a_full_refresh(spark, odd_dir, tmp_path):
    fact = read_source(spark, odd_dir, "fact_revenue")
    early = F.coalesce(F.year("date") < 2021, F.lit(False))
    paths = {"early": f"{tmp_path}/early", "late": f"{tmp_path}/late"}
    fact.where(early).write.parquet(paths["early"])
    fact.where(~early).limit(50).write.parquet(paths["late"])
    state = f"{tmp_path}/state"
    assert refresh.take_in(spark, state, odd_dir, {"early": paths["early"]}) == ["revenue_feed", "early"]
    assert refresh.take_in(spark, state, odd_dir, paths) == ["late"]
    assert refresh.take_in(spark, state, odd_dir, paths) == []
    # The part lands again, whole this time: its first rows go.
    fact.where(~early).write.mode("overwrite").parquet(paths["late"])
    assert refresh.take_in(spark, state, odd_dir, paths) == ["late"]
    wide, actual = refresh.current_tables(spark, state)
    assert multisets_equal(wide, wide_revenue(spark, odd_dir)) and multisets_equal(actual, consolidated(spark, odd_dir))
    entries = refresh.parts_taken(spark, state).collect()
    assert sum(e["fact_rows"] for e in entries) == fact.count() and sum(e["actual_rows"] for e in entries) == actual.count()
