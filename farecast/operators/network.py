"""Dense regression network trained data-parallel on Spark.

Each epoch broadcasts the current weights. Every few thousand rows then make one run of Adam
of their own, and the runs' weights are averaged by row count (parameter averaging after
Zinkevich et al., 2010). A task does many runs side by side, as one stack of matrices. The
result is the mean over the later epochs, which is steadier than the last epoch alone. Only
the weights (a few hundred numbers) cross the driver. Scoring is an iterator pandas UDF that
unpacks the broadcast weights once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

HIDDEN = (13, 13, 13, 13, 13)
# Share of the gradient that inactive units still receive, so that none stays silent for good.
LEAK = 0.3
# Runs that a task does side by side.
RUNS = 16
# Rows are dealt to at most so many partitions, until each holds so many rows.
FEW_PARTITIONS, PARTITION_ROWS = 32, 262_144


class LabelScale(NamedTuple):
    """Labels as the network learns them: near the median in proportion, far from it by logarithm."""

    centre: float
    spread: float
    mean: float
    deviation: float
    low: float
    high: float

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> LabelScale:
        quarter, centre, last = df.agg(F.percentile_approx(label, [0.25, 0.5, 0.75], 10_000)).first()[0]
        bent = F.asinh((F.col(label) - centre) / ((last - quarter) / 2 or 1.0))
        mean, deviation, low, high = df.agg(F.avg(bent), F.stddev_pop(bent), F.min(bent), F.max(bent)).first()
        deviation = deviation or 1.0
        return cls(centre, (last - quarter) / 2 or 1.0, mean, deviation, (low - mean) / deviation, (high - mean) / deviation)

    def inner(self, label: np.ndarray) -> np.ndarray:
        return (np.arcsinh((label - self.centre) / self.spread) - self.mean) / self.deviation

    def outer(self, value: np.ndarray) -> np.ndarray:
        """Predictions as labels, inside the range of the labels learned from."""
        return np.sinh(np.clip(value, self.low, self.high) * self.deviation + self.mean) * self.spread + self.centre


def init_weights(n_inputs: int, hidden=HIDDEN, seed: int = 7, bias: float = 0.1) -> list[np.ndarray]:
    """He-initialised weights; hidden biases start slightly positive so units start active.

    Returns [W1, b1, ..., Wout, bout].
    """
    rng = np.random.default_rng(seed)
    sizes = [n_inputs, *hidden, 1]
    params = []
    for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        start = bias if i < len(hidden) else 0.0
        params += [rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)), np.full(b, start)]
    return params


def forward(params, X):
    acts = [X]
    h = X
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return acts


def predict(params, X) -> np.ndarray:
    return forward(params, X)[-1][:, 0]


class Runs:
    """Runs of Adam side by side, each with its own weights, moments and rows.

    Gradients are clipped to a global norm of ``clip_norm`` per run, so one mini-batch of
    extreme labels cannot push every unit of a layer into the dead ReLU region.
    """

    def __init__(self, params, runs: int, lr: float = 0.01, batch: int = 128, seed: int = 0, clip_norm: float | None = 1.0):
        self.flat = np.tile(_flatten(params), (runs, 1))
        self.slopes, self.m, self.v = (np.zeros_like(self.flat) for _ in range(3))
        self.layers, self.grads = self._layers(self.flat, params), self._layers(self.slopes, params)
        self.lr, self.batch, self.clip_norm, self.step = lr, batch, clip_norm, 0
        self.rng = np.random.default_rng(seed)

    @staticmethod
    def _layers(flat: np.ndarray, like) -> list[np.ndarray]:
        """Views of each run's matrices; a layer's biases lie behind its weights and are the matrix's last row."""
        sizes = [w.size + b.size for w, b in zip(like[::2], like[1::2])]
        return [flat[:, end - n: end].reshape(len(flat), -1, b.size) for end, n, b in zip(np.cumsum(sizes), sizes, like[1::2])]

    def _fill_slopes(self, X: np.ndarray, y: np.ndarray, share: np.ndarray) -> None:
        """Gradients of the squared error; ``share`` is each row's part of its mini-batch.

        Rows lie side by side in ``X`` and in all that follows from it, with a last line of ones for the biases.
        """
        acts = [X]
        for w in self.layers[:-1]:
            h = np.ones((len(X), w.shape[2] + 1, X.shape[2]))
            np.matmul(w.transpose(0, 2, 1), acts[-1], out=h[:, :-1])
            acts.append(np.maximum(h, 0.0, out=h))
        delta = (self.layers[-1].transpose(0, 2, 1) @ acts[-1] - y[:, None]) * (2.0 * share[:, None])
        for i in reversed(range(len(self.layers))):
            np.matmul(acts[i], delta.transpose(0, 2, 1), out=self.grads[i])
            if i:
                passed = (acts[i][:, :-1] > 0) * (1.0 - LEAK)
                passed += LEAK
                delta = np.multiply(self.layers[i][:, :-1] @ delta, passed, out=passed)

    def learn(self, X: np.ndarray, y: np.ndarray) -> np.ndarray:
        """One pass over (X, y) in shuffled mini-batches, dealt evenly to the runs; the number of rows of each run."""
        b1, b2, eps = 0.9, 0.999, 1e-7
        runs, n = len(self.flat), len(y)
        steps = -(-n // runs)
        order = np.resize(self.rng.permutation(n), steps * runs).reshape(steps, runs).T
        counts = (np.arange(steps * runs) < n).reshape(steps, runs).T.astype(float)  # 0 where a run is a row short
        dealt, labels = np.ones((runs, steps, X.shape[1] + 1)), y[order]
        dealt[:, :, :-1] = X[order]
        for start in range(0, steps, self.batch):
            own = slice(start, start + self.batch)
            self._fill_slopes(dealt[:, own].transpose(0, 2, 1), labels[:, own], counts[:, own] / np.maximum(counts[:, own].sum(axis=1, keepdims=True), 1))
            g = self.slopes
            if self.clip_norm:
                norm = np.sqrt(np.einsum("rw,rw->r", g, g))
                g *= (self.clip_norm / np.maximum(norm, self.clip_norm))[:, None]
            self.step += 1
            self.m += (1 - b1) * (g - self.m)
            self.v += (1 - b2) * (g * g - self.v)
            self.flat -= self.lr / (1 - b1 ** self.step) * self.m / (np.sqrt(self.v / (1 - b2 ** self.step)) + eps)
        return counts.sum(axis=1)


def _flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def _unflatten(flat, like):
    out, i = [], 0
    for p in like:
        out.append(np.asarray(flat[i:i + p.size]).reshape(p.shape))
        i += p.size
    return out


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels (the last column) in blocks of at least ``rows`` rows but for the last; NULL (already scaled) counts as 0."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(np.nan_to_num(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)))
            n += batch.num_rows
        if n >= rows:
            table = np.concatenate(held)
            yield table[:, :-1], table[:, -1]
            held, n = [], 0
    if n:
        table = np.concatenate(held)
        yield table[:, :-1], table[:, -1]


PACKED = "features binary, labels array<double>"


def pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """``blocks`` as one row each."""
    for X, y in blocks(batches, rows):
        yield pa.RecordBatch.from_arrays([pa.array([X.tobytes()], pa.binary()), pa.array([y], pa.list_(pa.float64()))], ["features", "labels"])


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of each packed block."""
    for batch in batches:
        for features, labels in zip(batch.column("features"), batch.column("labels")):
            y = labels.values.to_numpy()
            yield np.frombuffer(features.as_buffer()).reshape(len(y), -1), y


def train(spark: SparkSession, rows: DataFrame, features, label: str, epochs: int = 20, lr: float = 0.01,
          batch: int | None = None, seed: int = 7, clip_norm: float | None = 1.0, rows_per_run: int = 4096, count: int | None = None):
    """Train on ``rows`` (scaled features, label); returns the weights and the ``LabelScale``.

    Labels are learned on a logarithmic scale around their median, whole and with their sign,
    so refunds and very large sales count without drowning the rest. The number of partitions
    follows from the number of rows alone, never from the cluster; partitions are streamed in
    blocks of up to ``RUNS`` runs, so a larger one takes more time but no more memory. ``count`` is
    the number of rows with a label, where the caller can tell it at less cost.
    """
    data = rows.select(*features, F.col(label).cast("double").alias("__y")).where(F.col("__y").isNotNull())
    count = data.count() if count is None else count
    partitions = max(1, min(count // rows_per_run, FEW_PARTITIONS), count // PARTITION_ROWS)
    batch = batch or (128 if count >= rows_per_run else 16)  # few rows need small steps to make enough of them
    # Each epoch reads the rows as ready blocks of numbers instead of turning them into arrays anew.
    stored = data.repartition(partitions).mapInArrow(lambda batches: pack(batches, RUNS * rows_per_run), PACKED).persist(StorageLevel.MEMORY_AND_DISK)
    template = init_weights(len(features), seed=seed)
    flat = _flatten(template)
    later = []
    schema = StructType([StructField("w", ArrayType(DoubleType()))])
    try:
        scale = LabelScale.fit(stored.select(F.explode("labels").alias("__y")), "__y")
        for epoch in range(epochs):
            current = spark.sparkContext.broadcast(flat)

            def local_epoch(batches, current=current, epoch=epoch):
                total, n = 0.0, 0
                for X, labels in unpack(batches):
                    y = scale.inner(labels)
                    part_seed = seed * 100_003 + epoch * 1_009 + int(abs(y[:8].sum() * 1e6)) % 997
                    runs = Runs(_unflatten(current.value, template), max(1, len(y) // rows_per_run), lr, batch, part_seed, clip_norm)
                    total, n = total + runs.learn(X, y) @ runs.flat, n + len(y)
                if n:
                    # Row-weighted weights with the row count appended as the last entry.
                    yield pa.RecordBatch.from_arrays([pa.array([[*total, float(n)]], pa.list_(pa.float64()))], ["w"])

            local = stored.mapInArrow(local_epoch, schema)
            # Element-wise sums across partitions, combined map-side; only the
            # summed vector reaches the driver, however many partitions trained.
            sums = (local.select(F.posexplode("w").alias("pos", "v")).groupBy("pos")
                    .agg(F.sum("v").alias("v")).collect())
            vec = np.zeros(len(sums))
            for r in sums:
                vec[r["pos"]] = r["v"]
            flat = vec[:-1] / vec[-1]
            if epoch >= epochs // 2:
                later.append(flat)
            current.unpersist()
    finally:
        stored.unpersist()
    return _unflatten(np.mean(later, axis=0), template), scale


def weights_table(spark: SparkSession, params, scale: LabelScale, features) -> DataFrame:
    """The network as rows: one per weight matrix or bias, plus the label scaling."""
    rows = [(i, [float(x) for x in p.ravel()], list(p.shape) + ([1] if p.ndim == 1 else []))
            for i, p in enumerate(params)]
    rows.append((-1, [float(x) for x in scale], [len(scale), 1]))
    schema = StructType([StructField("position", IntegerType()), StructField("values", ArrayType(DoubleType())),
                         StructField("shape", ArrayType(IntegerType()))])
    return spark.createDataFrame(rows, schema)


def load_weights(table: DataFrame):
    rows = sorted(table.collect(), key=lambda r: r["position"])
    scale = LabelScale(*rows[0]["values"])
    params = []
    for r in rows[1:]:
        a = np.asarray(r["values"]).reshape(r["shape"])
        params.append(a[:, 0] if r["shape"][1] == 1 and len(params) % 2 == 1 else a)
    return params, scale


def predictor(spark: SparkSession, params, scale: LabelScale):
    """An iterator pandas UDF over the feature columns; weights unpacked once per task."""
    shared = spark.sparkContext.broadcast((params, scale))

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        w, own = shared.value
        for cols in batches:
            X = np.column_stack([c.astype(float).fillna(0.0).to_numpy() for c in cols])
            yield pd.Series(own.outer(predict(w, X)))

    return score
