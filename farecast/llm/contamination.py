"""Find passages of benchmark questions and answers inside documents.

Every run of ten words of an item is a key of one Aho-Corasick automaton. A document
is normalised once and scanned once; matches are mapped back to word numbers and to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.llm.words import LETTERS
from farecast.session import materialize

WINDOW_WORDS = 10
# Items are scanned for in blocks of at most about this many characters, which bounds
# both the automaton's memory and what is sent to the executors.
BLOCK_CHARS = 2_000_000
OVERLAP = ("struct<n_words:long, items:array<long>, "
           "passages:array<struct<first:int, last:int, start:int, end:int>>>")
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def item_windows(items: list[tuple[int, bytes | None]], size: int = WINDOW_WORDS, least_words: int = 1) -> dict[str, tuple[int, list[int]]]:
    """Each window's text, with its number of words and the items it comes from. Items of fewer than ``least_words`` have none."""
    windows: dict[str, tuple[int, list[int]]] = {}
    for item, text in items:
        words = _plain(text)
        for i in range(max(1, len(words) - size + 1) if len(words) >= max(1, least_words) else 0):
            own = words[i: i + size]
            windows.setdefault(f" {b' '.join(own).decode('latin-1')} ", (len(own), []))[1].append(item)
    return windows


def _scan(text: bytes | None, automaton, passages, items) -> tuple[int, list[int], list[dict]]:
    words = _plain(text)
    plain = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(plain.decode("latin-1"))) if automaton else []
    if not matches:
        return len(words), list(items), list(passages)
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in matches]) - 1
    first = last + 1 - np.array([size for _, (size, _) in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    for p in passages:
        change[p["first"]] += 1
        change[p["last"] + 1] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change) > 0))))
    at = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
    found = [{"first": int(a), "last": int(b) - 1, "start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
    return len(words), sorted({*items, *(i for _, (_, own) in matches for i in own if i is not None)}), found


def _scanner(windows: dict[str, tuple[int, list[int]]]) -> Callable:
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton() if windows else None
        for key, value in windows.items():
            automaton.add_word(key, value)
        if windows:
            automaton.make_automaton()
        for texts, passages, items in batches:
            yield pd.DataFrame([_scan(*row) for row in zip(texts, (automaton for _ in texts), passages, items)],
                               columns=["n_words", "items", "passages"])

    return scan


def mark_benchmark_passages(docs: DataFrame, items: DataFrame, into: str, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", least_words: int = 1) -> DataFrame:
    """Add struct column ``into`` to ``docs``: ``n_words``, the ``items`` found, and merged ``passages``.

    A passage has its first and last word number and its start and end (exclusive)
    in code points of the original text. An item of fewer than ten words is found as a
    whole, unless it has fewer than ``least_words``; one without words, never. Items with a NULL id mark passages but are not
    listed. NULL documents have no words. All other columns stay as they are.
    """
    size = items.agg(F.sum(F.length(item_text_column)).alias("n")).first()["n"] or 0
    blocks = 1 + size // BLOCK_CHARS
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("items"),
                       F.array().cast("array<struct<first:int, last:int, start:int, end:int>>").alias("passages"))
    docs = docs.withColumn(into, nothing)
    rows = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("binary").alias("text"))
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        scan = F.pandas_udf(_scanner(item_windows([(r["id"], None if r["text"] is None else bytes(r["text"])) for r in own], least_words=least_words)),
                            OVERLAP).asNondeterministic()
        docs = docs.withColumn(into, scan(F.col(text_column).cast("binary"), F.col(f"{into}.passages"), F.col(f"{into}.items")))
        if blocks > 1:
            docs = materialize(docs, docs.sparkSession, "benchmark_passages")
    return docs
