"""Count the tokens of whole texts under a byte-pair vocabulary, without encoding them one by one.

A text splits into pre-tokens across which no piece of the vocabulary reaches. Distinct
pre-tokens of a batch are held as one ragged array of symbols; every round merges the
best-ranked pair of every pre-token at once, until none can merge. What survives is counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from farecast.llm.words import chunks

SPACE = "▁"  # stands for a blank in the vocabulary
LONG = 48  # pre-tokens of more characters are cut where no piece joins two neighbours
KNOWN_LIMIT = 400_000  # pre-tokens whose counts a task remembers at a time
COUNTS = "struct<n_bytes:long, n_tokens:long>"
_PRETOKEN = re.compile(" *[^ ]+| +")
_DONE = np.int64(2**62)


class Merges:
    """The vocabulary as arrays: symbols, and for each pair of symbols the rank and symbol of their merge."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in ids}
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *(c for p in scores for c in p)]))}
        # A character that is no piece is written as its UTF-8 bytes, one token each.
        self.cost = np.array([1 if s in scores else len(s.encode()) for s in self.symbols])
        # Characters that no piece has stand as minus their number of bytes.
        codes = np.arange(0x110000)
        self.by_code = -(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)).astype(np.int64)
        for s, i in self.symbols.items():
            if len(s) == 1:
                self.by_code[ord(s)] = i
        self.neighbours = {p[i: i + 2] for p in scores for i in range(len(p) - 1)}
        rank = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted((self.symbols[p[:i]] << 32 | self.symbols[p[i:]], rank[scores[p]], self.symbols[p])
                       for p in scores for i in range(1, len(p)) if p[:i] in self.symbols and p[i:] in self.symbols)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        fits = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(fits, self.ranks[at] << 32, _DONE), self.merged[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        symbols = self.by_code[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        total = np.zeros(len(words), np.int64)
        last = np.append(owner[1:] != owner[:-1], True)
        rank, merged = self._rank(symbols, np.append(symbols[1:], -1))
        rank[last] = _DONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            # The place in the low bits lets the leftmost of equal ranks win.
            best = np.minimum.reduceat(np.where(rank < _DONE, rank | np.arange(len(rank)), _DONE), starts)
            ended = np.repeat(best == _DONE, np.diff(np.append(starts, len(symbols))))
            left = symbols[ended]
            total += np.bincount(owner[ended], np.where(left >= 0, self.cost[left], -left), len(words)).astype(np.int64)
            at = best[best < _DONE] & 0xFFFFFFFF
            symbols[at], last[at] = merged[at], last[at + 1]
            stays = ~ended
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            symbols, owner, last, rank, merged = (x[stays] for x in (symbols, owner, last, rank, merged))
            # Only pairs beside a merge have changed.
            at = np.concatenate((at, at[at > 0] - 1))
            rank[at], merged[at] = self._rank(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
            rank[last] = _DONE
        return total

    def cut(self, word: str) -> list[str]:
        """Parts of a long pre-token across which no piece reaches."""
        edges = [0, *(i for i in range(1, len(word)) if word[i - 1: i + 1] not in self.neighbours), len(word)]
        return [word[a:b] for a, b in zip(edges[:-1], edges[1:])]


def count_texts(texts: list[bytes], merges: Merges, known: dict[str, int]) -> list[int]:
    """Tokens of each text. ``known`` remembers pre-tokens from one call to the next."""
    # The library puts one blank before a text and treats the blank's stand-in as a blank.
    split = [_PRETOKEN.findall(" " + t.decode("utf-8", "replace").replace(SPACE, " ")) if t else [] for t in texts]
    if len(known) > KNOWN_LIMIT:
        known.clear()
    new = list(set().union(*split).difference(known))
    parts = [merges.cut(w) if len(w) > LONG else [w] for w in new]
    counts = merges.count([p for own in parts for p in own]) if new else np.zeros(0, np.int64)
    ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(int)]
    known.update(zip(new, np.diff(ends).tolist()))
    return [sum(map(known.__getitem__, own)) for own in split]


def token_counter(model: str = "piece_bpe_32k.model", folder: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is a SentencePiece BPE file with byte fallback and no text normalisation, in
    ``folder`` or where ``TOKENIZER_DIR`` points on each executor. Counts equal the library's,
    without begin and end tokens. NULL and empty texts have 0 of both.
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merges, known = Merges(os.path.join(folder or os.environ["TOKENIZER_DIR"], model)), {}
        for texts in batches:
            own = texts.tolist()
            yield pd.DataFrame({"n_bytes": [len(t or b"") for t in own],
                                "n_tokens": [n for run in chunks(own) for n in count_texts(run, merges, known)]}, dtype="int64")

    counted = F.pandas_udf(count, COUNTS).asNondeterministic()
    return lambda text: counted(text.cast("binary"))
