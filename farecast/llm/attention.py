"""Score texts with a causal self-attention model over subword ids, beside a word-frequency base.

The network predicts the class of the next subword: frequent subwords are classes of their
own, the others share classes, within which their frequency in the training texts decides.
Long texts are cut into overlapping windows; a subword is scored once, in the window that
shows it the most context, and windows of many texts are computed as one masked batch.

A word's probability is that of the class of its first subword, given all before it in the
window, times the word's share of the class. Words seen in training have a share by their
count, less a discount; the discounts go to unseen words, which the network spells.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farecast.llm.words import BLANKS, mix
from farecast.session import materialize

END = 50256  # the id left free by the subword file; it ends a text and stands before its start
OWN, SHARED = 256, 32  # classes with one subword, and with several
INPUTS = 2048  # subwords with an embedding of their own
WIDTH, WINDOW, STRIDE = 12, 32, 24
# The network starts from weights fitted on at most this many training texts, chosen by a hash,
START_TEXTS = 2000
# and then learns in rounds from all windows of all training texts, each window in one of the rounds.
ROUNDS = 2
# Scored positions whose chances are computed at once, few enough to stay in a core's cache.
POSITIONS = 512
# Words that are sent to every executor with their counts; the others' counts are joined.
COMMON_WORDS = 500_000


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The subword encoder, and which ids open a word (an end counts as one). Each word has a space before it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    opens = np.zeros(END + 1, bool)
    opens[[END, *(i for subword, i in ranks.items() if subword.startswith(b" "))]] = True
    return tiktoken.Encoding("subwords", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={}), opens


@dataclass
class Classes:
    """Each subword's class, its log10 probability within the class, and its embedding row."""

    of: np.ndarray
    within: np.ndarray
    row: np.ndarray


def make_classes(counts: np.ndarray) -> Classes:
    """Classes by frequency; those that share one have about the same frequency."""
    order = np.argsort(-counts, kind="stable")
    smooth = counts + 0.1
    of, row = np.empty(len(counts), np.int64), np.full(len(counts), INPUTS)
    row[order[:INPUTS]] = np.arange(INPUTS)
    tail = np.cumsum(smooth[order[OWN:]])
    of[order[:OWN]] = np.arange(OWN)
    of[order[OWN:]] = OWN + np.minimum((tail / tail[-1] * SHARED).astype(np.int64), SHARED - 1)
    return Classes(of, np.log10(smooth / np.bincount(of, smooth, OWN + SHARED)[of]), row)


def word_keys(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word. ``ids`` holds whole texts, each with its end, and words open at ``first``."""
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    return mix(np.add.reduceat(mix((place.astype(np.uint64) << np.uint64(16)) + ids.astype(np.uint64)), first)).view(np.int64)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that lie end to end into windows: positions, which of them are scored, and the text of each window."""
    each = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), each)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    scored = (at < lengths[text][:, None]) & ((start[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    return (np.cumsum(lengths) - lengths)[text][:, None] + np.minimum(at, lengths[text][:, None] - 1), scored, text


class Attention:
    """One causal attention layer. ``p`` holds the weights by name."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"embed": (INPUTS + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, OWN + SHARED)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(WIDTH)).astype(np.float32) for k, s in shapes.items()}
        self.p |= {"far": np.zeros(WINDOW, np.float32), "bias": np.zeros(OWN + SHARED, np.float32)}
        ago = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        self.ago, self.later = np.maximum(ago, 0), np.where(ago < 0, np.float32(-1e9), np.float32(0))

    def _attend(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.p
        q, k = x @ (p["query"] / np.float32(np.sqrt(WIDTH))), x @ p["key"]
        weights = q @ k.transpose(0, 2, 1)
        weights += p["far"][self.ago] + self.later
        np.exp(np.minimum(weights, 60, out=weights), out=weights)
        weights /= weights.sum(axis=2, keepdims=True)
        return q, k, weights, weights @ x

    def finish(self) -> Attention:
        """Fix what scoring reuses. The largest possible exponents are taken off, so that none overflows."""
        p, embed = self.p, self.p["embed"]
        scale = np.float32(1 / np.sqrt(WIDTH))
        most = (embed @ p["query"] * scale @ (embed @ p["key"]).T).max() + p["far"].max()
        self.near = (p["far"][self.ago] + self.later - most).astype(np.float32)
        self.shift = p["bias"] - (embed @ p["out"]).max() - (embed @ p["value"] @ p["out"]).max() - p["bias"].max()
        return self

    def log_chances(self, rows: np.ndarray, scored: np.ndarray, classes: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of the class that follows each scored position, and of any new word there.

        ``opening`` is the share of each class that opens a word.
        """
        p, x = self.p, self.p["embed"][rows]
        flat = x.reshape(-1, WIDTH)
        q, k = (flat @ (p["query"] / np.float32(np.sqrt(WIDTH)))).reshape(x.shape), (flat @ p["key"]).reshape(x.shape)
        weights = q @ k.transpose(0, 2, 1)
        weights += self.near
        np.exp(weights, out=weights)
        mean = (weights @ np.concatenate((x, np.ones_like(x[:, :, :1])), axis=2))[scored]  # the last column sums the weights
        logits = (x[scored] + mean[:, :-1] / mean[:, -1:] @ p["value"]) @ p["out"]
        logits += self.shift
        chosen = logits[np.arange(len(classes)), classes]
        np.exp(logits, out=logits)
        total, opened = (logits @ np.stack((np.ones_like(opening), opening), axis=1).astype(logits.dtype)).T
        return (chosen - np.log(total)) / np.log(10), np.log10(opened / total)

    def _class_slopes(self, states: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients by the state at each scored position, and by the output weights with the bias as last row."""
        n = len(classes)
        known = np.concatenate((states, np.ones((n, 1), np.float32)), axis=1)
        out = np.concatenate((self.p["out"], self.p["bias"][None])).T
        by_state, by_out = np.empty_like(states), np.zeros_like(out)
        held = np.empty((len(out), POSITIONS), np.float32)
        for i in range(0, n, POSITIONS):
            own = slice(i, min(i + POSITIONS, n))
            chance = np.matmul(out, known[own].T, out=held[:, :own.stop - i])  # a line per class
            chance -= chance.max(axis=0)
            np.exp(chance, out=chance)
            chance *= 1 / (n * chance.sum(axis=0))
            chance[classes[own], np.arange(own.stop - i)] -= np.float32(1 / n)
            by_state[own] = (self.p["out"] @ chance).T
            by_out += chance @ known[own]
        return by_state, by_out.T

    def slopes(self, rows: np.ndarray, scored: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood."""
        p = self.p
        x = p["embed"][rows]
        q, k, weights, mean = self._attend(x)
        by_state = np.zeros_like(x)
        by_state[scored], by_out = self._class_slopes((x + mean @ p["value"])[scored], classes)
        by_mean = by_state @ p["value"].T
        by_weights = by_mean @ x.transpose(0, 2, 1)
        by_score = weights * (by_weights - (by_weights * weights).sum(axis=2, keepdims=True))
        by_q, by_k = by_score @ k, by_score.transpose(0, 2, 1) @ q
        scale = np.float32(1 / np.sqrt(WIDTH))
        by_x = by_state + weights.transpose(0, 2, 1) @ by_mean + by_q @ p["query"].T * scale + by_k @ p["key"].T
        cells = rows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        embed = np.bincount(cells.ravel(), by_x.ravel(), p["embed"].size).reshape(p["embed"].shape).astype(np.float32)
        product = lambda a, b: a.reshape(-1, WIDTH).T @ b.reshape(-1, b.shape[-1])
        far = np.bincount(self.ago.ravel(), np.where(self.later == 0, by_score.sum(axis=0), 0).ravel(), WINDOW).astype(np.float32)
        return {"embed": embed, "query": product(x, by_q) * scale, "key": product(x, by_k), "value": product(mean, by_state),
                "out": by_out[:-1], "bias": by_out[-1], "far": far}


class Adam:
    """Adam steps on a model's weights."""

    def __init__(self, model: Attention):
        self.model, self.steps = model, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}

    def step(self, rate: float, rows: np.ndarray, scored: np.ndarray, classes: np.ndarray) -> None:
        self.steps += 1
        for name, slope in self.model.slopes(rows, scored, classes).items():
            first, second = self.moments[name]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            change = rate * first / (1 - 0.9**self.steps) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)
            self.model.p[name] -= change.astype(np.float32)


def fit(texts: list[np.ndarray], classes: Classes, steps: int = 600, batch: int = 192, seed: int = 0) -> Attention:
    """Fit on windows drawn from whole texts, each a sequence of ids that starts and ends with ``END``."""
    model = Attention(seed)
    if not texts:
        return model
    inputs, targets = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
    at, scored, _ = windows(np.array([len(t) - 1 for t in texts]))
    draw, adam = np.random.default_rng(seed), Adam(model)
    for step in range(1, steps + 1):
        own = draw.integers(len(at), size=batch)
        adam.step(0.02 * min(1, step / 30) * (1 - 0.95 * step / steps), classes.row[inputs[at[own]]], scored[own], classes.of[targets[at[own]][scored[own]]])
    return model


def windows_of_round(count: int, round_: int) -> np.ndarray:
    """Which of ``count`` windows a round learns from; the rounds together take each window once."""
    return np.arange(round_, count, ROUNDS)


def fit_on_all(encoded: DataFrame, model: Attention, classes: Classes, batch: int = 192, rate: float = 0.002) -> Attention:
    """Go on fitting ``model`` on every window of all texts of ``encoded``.

    In each round every partition learns from the next of its windows and returns its weights; their mean by
    number of windows starts the next round. Partitions' weights are added up on the executors first.
    """
    shapes = {k: v.shape for k, v in model.p.items()}
    partitions = encoded.rdd.getNumPartitions()

    def packed(weights: np.ndarray, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([n], pa.int64())], ["weights", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for own in batches:
            for weights, windows_ in zip(own.column("weights"), own.column("n").to_pylist()):
                total, n = total + np.frombuffer(weights.as_buffer()), n + windows_
        if n:
            yield packed(total, n)

    for round_ in range(ROUNDS):
        sent = encoded.sparkSession.sparkContext.broadcast(model.p)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, round_=round_) -> Iterator[pa.RecordBatch]:
            own, n = Attention(), 0
            own.p = {k: v.copy() for k, v in sent.value.items()}
            adam, draw = Adam(own), np.random.default_rng(round_)
            for part in batches:
                for run in _runs(part):
                    texts = _ids(run.column("ids"))
                    inputs, targets = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
                    at, scored, _ = windows(np.array([len(t) - 1 for t in texts]))
                    chosen = draw.permutation(windows_of_round(len(at), round_))
                    for i in range(0, len(chosen), batch):
                        at_, mask = at[chosen[i: i + batch]], scored[chosen[i: i + batch]]
                        adam.step(rate * len(at_) / batch, classes.row[inputs[at_]], mask, classes.of[targets[at_][mask]])
                    n += len(chosen)
            if n:
                yield packed(np.concatenate([v.ravel() for v in own.p.values()]).astype(float) * n, n)

        learnt = encoded.select("ids").mapInArrow(learn, "weights binary, n long")
        sums = learnt.repartition(max(1, int(partitions**0.5))).mapInArrow(add_up, "weights binary, n long").collect()
        if sums:
            mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["n"] for r in sums)
            ends = np.cumsum([np.prod(s) for s in shapes.values()])[:-1]
            model.p = {k: part.reshape(s).astype(np.float32) for (k, s), part in zip(shapes.items(), np.split(mean, ends))}
        sent.unpersist()
    return model


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and per class the log10 number of words it opens and the share left to unseen words."""

    words: np.ndarray
    n: np.ndarray
    size: np.ndarray
    unseen: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` are here, and the counts of those."""
        if not len(self.words):
            return np.zeros(len(words), bool), self.n
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return found, self.n[at[found]]


def make_vocabulary(common: pa.Table, opening: pa.Table, classes: Classes, discount: float) -> Vocabulary:
    """``common`` has words and counts, ``opening`` how many words each subword opens and how many ``distinct`` ones."""
    kind = classes.of[opening.column("first").to_numpy()]
    size = np.bincount(kind, opening.column("n").to_numpy(), OWN + SHARED)
    left = np.bincount(kind, opening.column("distinct").to_numpy(), OWN + SHARED) * discount
    common = common.sort_by("word")
    return Vocabulary(common.column("word").to_numpy(), common.column("n").to_numpy(), np.log10(np.maximum(size, 1)),
                      np.log10(np.where(size > 0, left / np.maximum(size, 1), 1)))


def log_probabilities(texts: list[np.ndarray], model: Attention, classes: Classes, opens: np.ndarray, vocabulary: Vocabulary,
                      batch: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text, hash, and two log10 chances: ``counted``, to which that of its discounted count is added, and ``spelt``.

    Texts are ids that start and end with ``END``; the end counts as a word. ``spelt`` is meaningless for words of the vocabulary.
    """
    inputs, targets = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
    lengths = np.array([len(t) - 1 for t in texts])
    at, scored, _ = windows(lengths)
    rows, kinds = classes.row[inputs], classes.of[targets]
    first = np.flatnonzero(opens[targets])
    words = word_keys(targets, first)
    needed = opens[targets] | np.repeat(~vocabulary.find(words)[0], np.diff(np.append(first, len(targets))))
    share = np.bincount(classes.of, 10**classes.within * opens, OWN + SHARED) + 1e-9
    chances, opened = np.zeros(len(targets)), np.zeros(len(targets))
    for i in range(0, len(at), batch):
        own = at[i: i + batch]
        mask = scored[i: i + batch] & needed[own]
        place = own[mask]
        chances[place], opened[place] = model.log_chances(rows[own], mask, kinds[place], share)
    kind = kinds[first]
    counted = chances[first] + np.log10(share)[kind] - opened[first] - vocabulary.size[kind]
    # A word is spelt if its subwords follow each other, given that a word begins, and then another word begins.
    spelt = np.add.reduceat(chances + classes.within[targets], first) - opened[first] + np.where(targets[first] == END, 0, np.roll(opened[first], -1))
    return np.repeat(np.arange(len(texts)), lengths)[first], words, counted, spelt + vocabulary.unseen[kind]


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).astype(np.int64) for x in column.to_pylist()]


def _runs(batch: pa.RecordBatch, most: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of about ``most`` bytes, two per subword; a longer text is a run of its own."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column("ids")).to_pylist()):
        if size and size + n > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if size:
        yield batch.slice(start)


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", subwords: str = "byte_bpe_50k.tiktoken",
                folder: str | None = None) -> DataFrame:
    """Score every text with a word-frequency base and the attention model, both learnt from training texts.

    Texts whose id has a CRC-32 that ends in 0 (and those with a NULL id) are held out, the others
    train. One row per input row: ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens, base_score, score``, both scores log10 probabilities of the
    lower-cased words. NULL and empty texts consist of an end; other columns are ignored. Counts cover
    all training texts, and the network learns from every window of them. ``subwords`` is a file
    of ranks in ``folder``, or where ``TOKENIZER_DIR`` points on each executor.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    texts = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).cast("binary").alias("text"))

    def load() -> tuple[tiktoken.Encoding, np.ndarray]:
        return _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], subwords))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load()
        for batch in batches:
            plain = (b"".join(b" " + w for w in (t.as_py() or b"").translate(BLANKS).split()).decode("utf-8", "replace") for t in batch.column("text"))
            ids = [np.array([END, *encoder.encode_ordinary(t), END], np.uint16).tobytes() for t in plain]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(ids, pa.binary())], ["id", "held_out", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, opens = load()
        for batch in batches:
            for run in _runs(batch, 2_000_000):
                ids = np.concatenate([t[1:] for t in _ids(run.column("ids"))])
                first = np.flatnonzero(opens[ids])
                words, at, n = np.unique(word_keys(ids, first), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(ids[first[at]].astype(np.int32)), pa.array(n)], ["word", "first", "n"])

    id_type = texts.schema["id"].dataType.simpleString()
    encoded = materialize(texts.mapInArrow(encode, f"id {id_type}, held_out boolean, ids binary"), spark, "subword_ids")
    training = encoded.where("not held_out")
    counts = training.select("ids").mapInArrow(count, "word long, first int, n long").groupBy("word", "first").agg(F.sum("n").alias("n"))
    counts = materialize(counts, spark, "word_counts")
    frequent, levels = _most_frequent(counts, COMMON_WORDS)
    train_tokens, distinct = sum(r["n"] for r in levels), sum(r["rows"] for r in levels)
    below = train_tokens + 0.1 * (distinct + 1)
    once, twice = (sum(r["rows"] for r in levels if r["level"] == level) for level in (0, 8))
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))

    classes = _classes(training)
    start = training.select("ids").orderBy(F.xxhash64("ids")).limit(START_TEXTS).toArrow()
    model = fit_on_all(training, fit(_ids(start.column("ids")), classes), classes).finish()
    opening = counts.groupBy("first").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    common = counts.where(frequent).select("word", "n").toArrow()
    sent = spark.sparkContext.broadcast((model, classes, make_vocabulary(common, opening, classes, discount)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, opens = load()
        model, classes, vocabulary = sent.value
        for batch in batches:
            for run in _runs(batch):
                text, words, counted, spelt = log_probabilities(_ids(run.column("ids")), model, classes, opens, vocabulary)
                known, n = vocabulary.find(words)
                own, rare = text[known], ~known
                total = lambda values: pa.array(np.bincount(own, values, len(run)).astype(float))
                bounds = pa.array(np.append(0, np.cumsum(np.bincount(text[rare], minlength=len(run)))).astype(np.int32))
                others = pa.StructArray.from_arrays([pa.array(words[rare]), pa.array(counted[rare].astype(np.float32)),
                                                     pa.array(spelt[rare].astype(np.float32))], ["word", "counted", "spelt"])
                yield pa.RecordBatch.from_arrays(
                    [run.column("id"), run.column("held_out"), pa.array(np.bincount(text, minlength=len(run))), pa.array(np.bincount(own, minlength=len(run))),
                     total(np.log10((n + 0.1) / below)), total(counted[known] + np.log10(n - discount)),
                     pa.ListArray.from_arrays(bounds, others)], ["id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    rows = encoded.mapInArrow(score, f"id {id_type}, held_out boolean, n_tokens long, known long, base double, model double, "
                                     "rare array<struct<word: long, counted: float, spelt: float>>")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), spark, "common_word_scores")
    rare = rows.select("row", F.inline("rare")).join(counts.where(~frequent).select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(below))).alias("rare_base"),
                                   F.sum(F.coalesce(F.col("counted") + F.log10(F.col("n") - discount), "spelt")).alias("rare_model"))
    plus = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", plus("known", "rare_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("model", "rare_model").alias("score"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[Column, list[Row]]:
    """A condition met by the rows with the highest ``n``, at most ``most`` of them, and rows and sums by level of ``n``."""
    level = F.floor(8 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    held = np.cumsum([r["rows"] for r in levels])
    least = min((r["level"] for r, so_far in zip(levels, held) if so_far <= most), default=1000)
    return level >= least, levels


def _classes(encoded: DataFrame) -> Classes:
    """Classes by how often the texts hold each subword."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(END + 1, np.int64)
        for batch in batches:
            for run in _runs(batch, 2_000_000):
                counts += np.bincount(np.frombuffer(b"".join(run.column("ids").to_pylist()), np.uint16), minlength=END + 1)
                counts[END] -= len(run)  # the one before the start
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["subword", "n"])

    totals = encoded.select("ids").mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(END + 1)
    counts[totals.column("subword").to_numpy()] = totals.column("n").to_numpy()
    return make_classes(counts)
