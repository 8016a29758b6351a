"""Weight a collection to target shares of source, language and topic, and sample it.

Token totals per cell (one combination of the three) are raked: each round scales the
cells to the target share of every source, then language, then topic (iterative
proportional fitting). A document is sampled by its cell's weight over its cell's tokens,
and repeated where that asks for more than the cell has.
Everything is DataFrame functions; documents are read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farecast.session import broadcast_if_bounded, materialize

# Without given targets, a category's target share is its own share to this power,
# which lifts small sources and languages without making all alike.
POWER = 0.7
TOLERANCE = 1e-4
MAX_ROUNDS = 40
ROUNDS_A_JOB = 4


def token_count(text: str) -> Column:
    """Words of a text column; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_form(text: str) -> Column:
    """A text's form, which serves as its topic where a table names none: table, note, article or book."""
    words = F.coalesce(F.length(text), F.lit(0))
    return (F.when(F.contains(F.coalesce(text, F.lit("")), F.lit(" | ")), "table").when(words < 600, "note")
            .when(words < 6000, "article").otherwise("book"))


def rake(cells: DataFrame, by: Sequence[str], targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Add ``weight``, a share of the whole, to cells of categories ``by`` with their ``tokens``.

    ``targets`` may give, per category column, a table ``(value, share)``. Shares are
    scaled to the categories that have tokens; a category that its target leaves out gets
    weight 0. Ends when every category is within 0.01 % of its target, or after 40 rounds
    where the targets can't all be met.
    """
    spark = cells.sparkSession
    cells = cells.where("tokens > 0")
    for name in by:
        if targets and name in targets:
            given = targets[name].select(F.col("value").alias("__value"), F.col("share").cast("double").alias(f"__{name}"))
            cells = cells.join(given, F.col(name).eqNullSafe(F.col("__value")), "left").drop("__value").fillna(0.0, [f"__{name}"])
        else:
            cells = cells.withColumn(f"__{name}", F.pow(F.sum("tokens").over(Window.partitionBy(name)).cast("double"), F.lit(POWER)))
    cells = materialize(cells.withColumn("weight", F.col("tokens").cast("double")), spark, "mixture_cells")
    totals = {}
    for name in by:
        totals[name] = cells.groupBy(name).agg(F.first(f"__{name}").alias("share")).agg(F.sum("share").alias("n")).first()["n"] or 1.0
    for _ in range(0, MAX_ROUNDS, ROUNDS_A_JOB):
        for _ in range(ROUNDS_A_JOB):
            for name in by:
                now = F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"__{name}") / totals[name] / now).otherwise(0.0))
        off = [F.abs(F.sum("weight").over(Window.partitionBy(name)) * totals[name] / F.col(f"__{name}") - 1) for name in by]
        cells = materialize(cells.withColumn("off", F.greatest(F.lit(0.0), *off)), spark, "mixture_cells")
        if (cells.where("weight > 0").agg(F.max("off").alias("off")).first()["off"] or 0) < TOLERANCE:
            break
        cells = cells.drop("off")
    return cells.select(*by, "tokens", "weight")


def sample_to_targets(docs: DataFrame, by: Mapping[str, Column], into: str, text_column: str = "text", id_column: str = "doc_id",
                      targets: Mapping[str, DataFrame] | None = None, seed: int = 0, total_tokens: float | None = None) -> DataFrame:
    """Add struct column ``into``: the categories, ``n_tokens``, ``weight``, ``probability``, ``repeats`` and ``selected``.

    ``by`` names the categories and gives each as an expression; NULL is a category of its
    own. ``weight`` is how often a token of the document should count, 1 on average over all
    tokens. The sample is to hold ``total_tokens``, repeats included; by default as many as the
    collection has. A document that should count less than once for that is selected with that
    ``probability``; one that should count more often is always selected, and ``repeats`` says
    how often it counts, so a rare category never thins out the others. A hash of the id
    decides, so a rerun picks the same documents and rows that repeat an id share their fate.
    Documents without words have weight 0 and aren't selected.
    """
    names = list(by)
    described = docs.withColumn(into, F.struct(*(e.alias(n) for n, e in by.items()), token_count(text_column).alias("n_tokens")))
    cells = described.groupBy(*(F.col(into)[n].alias(n) for n in names)).agg(F.sum(F.col(into)["n_tokens"]).alias("tokens"))
    cells = rake(cells, names, targets)
    whole = cells.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    tokens = whole["tokens"] or 0
    wanted = (tokens if total_tokens is None else total_tokens) / (whole["weight"] or 1.0)
    share = F.col("weight") / F.col("tokens")
    known = broadcast_if_bounded(cells.select(F.struct(*names).alias("__cell"), (share * F.lit(tokens)).alias("__weight"),
                                              (share * F.lit(float(wanted))).alias("__copies")))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.coalesce(F.when(F.col(into)["n_tokens"] > 0, F.col("__copies")), F.lit(0.0))
    chance = F.least(copies, F.lit(1.0))
    joined = described.join(known, F.struct(*(F.col(into)[n].alias(n) for n in names)).eqNullSafe(F.col("__cell")), "left")
    return joined.withColumn(into, F.struct(
        *(F.col(into)[n].alias(n) for n in [*names, "n_tokens"]),
        F.when(F.col(into)["n_tokens"] > 0, F.coalesce("__weight", F.lit(0.0))).otherwise(0.0).alias("weight"), chance.alias("probability"),
        F.when(copies > 0, F.greatest(copies, F.lit(1.0))).otherwise(0.0).alias("repeats"), (draw < chance).alias("selected"),
    )).select(*docs.columns, into)
