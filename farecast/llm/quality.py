"""Grade documents with an ordinal classifier: one weight per hashed word, ordered thresholds.

The chance that a document's grade is at least k is ``sigmoid(score - threshold[k])``. All
thresholds share one score, a sum of weights of the distinct words and style marks of
the text, so a document's expected grade and the chance of each tail come from one model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecast.llm.words import LETTERS, chunks, mix, word_hashes

# The classifier is fitted on at most this many rated documents, chosen by a hash of their ids.
MAX_RATED = 12_000
# A feature gets a weight when at least this many rated documents have it.
MIN_DOCUMENTS = 10
# Each style mark counts this often, so that many ordinary words don't outweigh it.
STYLE_COPIES = 4
GRADES = "struct<expected:double, tails:array<double>>"
_MARKS = np.array(sorted(set(range(33, 127)) - set(range(48, 58)) - set(range(65, 91)) - set(range(97, 123))))


def _features(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct word hashes of each text, with hashes that stand for levels of its style.

    Style covers each punctuation mark, capitals, digits and repeated neighbours per word.
    """
    words, bounds = word_hashes(texts, LETTERS)
    out = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        own = words[a:b]
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        amounts = np.concatenate((counts[_MARKS], [counts[65:91].sum(), counts[48:58].sum(), np.sum(own[1:] == own[:-1])]))
        levels = np.clip(np.rint(2 * np.log2((amounts + 1e-9) / (len(own) + 1))), -14, 6).astype(np.int64) + 15
        marks = (np.arange(len(levels)) * 64 + levels)[amounts > 0] * STYLE_COPIES
        marks = mix((marks[:, None] + np.arange(1, STYLE_COPIES + 1)).ravel().astype(np.uint64))
        out.append(np.unique(np.concatenate((own, marks))))
    return out


@dataclass(frozen=True)
class GradeModel:
    """``features`` are sorted hashes with their ``weights``; ``thresholds`` rise with the grade."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the chance of a grade of at least 1, 2 and so on."""
        scores = np.zeros(len(texts))
        for i, own in enumerate(_features(texts)):
            at = np.minimum(np.searchsorted(self.features, own), max(0, len(self.features) - 1))
            if len(self.features):
                scores[i] = self.weights[at[self.features[at] == own]].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(texts: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 150, decay: float = 2e-4) -> GradeModel:
    """Fit weights and thresholds by Adam on the cumulative-link likelihood of all rated texts."""
    names, at = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    often = np.bincount(at, minlength=len(names)) >= MIN_DOCUMENTS
    rows, at = rows[often[at]], (np.cumsum(often, dtype=np.int32) - 1)[at[often[at]]]
    names = names[often]
    # Thresholds start at the log-odds of the grades seen, with one extra text in each grade.
    above = np.array([(np.sum(grades >= k) + levels - k) / (np.sum(grades < k) + k) for k in range(1, levels)])
    start = -np.log(above)
    # Steps between thresholds are kept as logarithms, so the thresholds stay in order.
    p = np.concatenate((np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    first, second, cut = np.zeros_like(p), np.zeros_like(p), len(names)

    def thresholds() -> np.ndarray:
        return p[cut] + np.concatenate(([0], np.cumsum(np.exp(p[cut + 1:]))))

    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1 if len(texts) else 1):
        scores = np.bincount(rows, p[at], minlength=len(texts))
        edges = np.concatenate(([-40], thresholds(), [40]))
        low, high = sigmoid(scores - edges[grades]), sigmoid(scores - edges[grades + 1])
        chance = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = np.zeros_like(p)
        slope[:cut] = np.bincount(at, (by_high - by_low)[rows], minlength=cut) / len(texts) + decay * p[:cut]
        by_edge = (np.bincount(grades, by_low, minlength=levels)[1:] - np.bincount(grades + 1, by_high, minlength=levels + 1)[1:levels]) / len(texts)
        slope[cut] = by_edge.sum()
        slope[cut + 1:] = np.cumsum(by_edge[::-1])[::-1][1:] * np.exp(p[cut + 1:])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        p -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return GradeModel(names, p[:cut].copy(), thresholds())


def fit_grades(docs: DataFrame, ratings: DataFrame, grade: Column, levels: int, id_column: str = "doc_id",
               text_column: str = "text", max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on the texts of rated documents. ``grade`` is an expression over ``ratings``, 0 to ``levels - 1``.

    Ratings whose grade or id is NULL are left out. Only feature hashes of the
    bounded sample reach the driver, never texts.
    """
    rated = (ratings.select(F.col(id_column).alias("rated_id"), grade.cast("int").alias("grade")).dropna()
             .orderBy(F.xxhash64("rated_id"), "grade").limit(max_rated))
    wanted = docs.select(F.col(id_column).alias("rated_id"), F.col(text_column).cast("binary").alias("text"))

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([own.view(np.int64) for run in chunks(texts.tolist()) for own in _features(run)])

    rows = wanted.join(F.broadcast(rated), "rated_id").select(features("text").alias("own"), "grade").toArrow()
    own = rows.column("own").combine_chunks()
    values, ends = own.flatten().to_numpy().view(np.uint64), np.concatenate(([0], np.cumsum(own.value_lengths().to_numpy())))
    texts = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return fit(texts, rows.column("grade").to_numpy().astype(np.int64), levels)


def grader(model: GradeModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct: ``expected`` grade and ``tails`` (the chance of grade 1 or more, 2 or more, ...).

    NULL counts as an empty text.
    """
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tails = np.concatenate([np.zeros((0, len(model.thresholds))), *(model.tails(run) for run in chunks(texts.tolist()))])
            yield pd.DataFrame({"expected": tails.sum(axis=1), "tails": list(tails)})

    graded = F.pandas_udf(grade, GRADES).asNondeterministic()
    return lambda text: graded(text.cast("binary"))
