"""Revenue update batches as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farecast.operators import changes as chg
from farecast.streaming.common import landed, run_to_sink


def stage_batches(spark: SparkSession, updates: DataFrame, staging: str | None = None,
                  checkpoint: str | None = None) -> str:
    """Land streamed update rows, each exactly once; returns the staging folder."""
    return run_to_sink(updates, spark, "revenue_updates_staged", staging, checkpoint)


def current_from_staged(spark: SparkSession, base: DataFrame, staging: str, schema) -> DataFrame:
    """The table after every staged update batch, in batch order.

    Batches are applied by their batch_id, not by arrival, so neither the cut into
    micro-batches nor a late row can change the result.
    """
    return chg.apply_changes(base, chg.effective_changes(chg.typed_updates(landed(spark, staging, schema))))
