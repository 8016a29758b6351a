"""Encode whole texts into the ids of a merge-type SentencePiece vocabulary, and decode ids into text.

A word starts as single characters. An agenda holds its adjacent pairs that form a piece,
best score first and leftmost first among equals; the top pair merges and its new
neighbours join the agenda, until no pair is left. Characters that are no piece become the
pieces of their UTF-8 bytes. Words repeat, so a task remembers the ids of those it has seen.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from farecast.llm.words import chunks

SPACE = "▁"  # stands for a blank in the vocabulary
KNOWN_LIMIT = 400_000  # words whose ids a task remembers at a time
KNOWN_LENGTH = 64  # longer words are rarely met again
LONG = 48  # from this length on, the agenda of a word is a heap
ID_BITS, PLACE_BITS = 24, 40
NOTHING = 1 << 62
ID_MASK, PLACE_MASK = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1


class Pieces:
    """A BPE vocabulary with byte fallback and without text normalisation."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        ids = {pieces[i]: i for i in plain}
        rank = {s: r for r, s in enumerate(sorted({self.library.get_score(i) for i in plain}, reverse=True))}
        # Every way to make a piece of two others: the pair's ids, then the score's rank and the new id in one number.
        self.pairs = {ids[p[:k]] << ID_BITS | ids[p[k:]]: rank[self.library.get_score(i)] << ID_BITS | i
                      for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.characters = {p: i for p, i in ids.items() if len(p) == 1}
        of_bytes = {int(pieces[i][3:-1], 16): i for i in range(size) if self.library.is_byte(i)}
        self.byte_ids = [of_bytes[b] for b in range(256)]
        self.surface = [b"" if self.library.is_control(i) else " ⁇ ".encode() if self.library.is_unknown(i) else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in of_bytes.items():
            self.surface[i] = bytes([b])
        self.opens_with_blank = np.zeros(size, bool)
        self.opens_with_blank[[i for i in plain if pieces[i].startswith(SPACE)]] = True
        self.silent = np.array([self.library.is_control(i) for i in range(size)])
        # No merge reaches over the start of a blank after other characters, unless a piece does.
        across = any(SPACE in p.lstrip(SPACE) for p in ids)
        self.words = re.compile(b"(?s).+" if across else b" *[^ ]+| +")
        self.width = "H" if size <= 1 << 16 else "I"
        self.known: dict[bytes, bytes] = {}
        self.unlike: set[bytes] = set()

    def merge(self, word: str) -> list[int]:
        """The ids of one word; a character that is no piece stands as the complement of its code point."""
        symbols = [self.characters.get(c) or ~ord(c) for c in word]
        # What the pair at each place makes: smaller numbers have better scores.
        joins = [self.pairs.get(a << ID_BITS | b, NOTHING) for a, b in zip(symbols, symbols[1:])]
        return (self._merge_long if len(word) > LONG else self._merge_short)(symbols, joins)

    def _merge_short(self, symbols: list[int], joins: list[int]) -> list[int]:
        """The agenda as a plain list in order of place, which is quicker to scan than a heap is to keep."""
        found = self.pairs.get
        while joins and (top := min(joins)) != NOTHING:
            place = joins.index(top)
            symbols[place] = made = top & ID_MASK
            del symbols[place + 1], joins[place]
            if place < len(joins):
                joins[place] = found(made << ID_BITS | symbols[place + 1], NOTHING)
            if place:
                joins[place - 1] = found(symbols[place - 1] << ID_BITS | made, NOTHING)
        return symbols

    def _merge_long(self, symbols: list[int], joins: list[int]) -> list[int]:
        """The agenda as a heap of scores and places, so that time hardly grows faster than the length."""
        found, end = self.pairs.get, len(symbols)
        joins.append(NOTHING)
        agenda = [join >> ID_BITS << PLACE_BITS | i for i, join in enumerate(joins) if join != NOTHING]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            top = heappop(agenda)
            place = top & PLACE_MASK
            join = joins[place]
            if join >> ID_BITS != top >> PLACE_BITS:
                continue  # one of the two has merged with another since
            right = after[place]
            symbols[place] = made = join & ID_MASK
            symbols[right], joins[right] = None, NOTHING
            after[place] = right = after[right]
            if right < end:
                before[right] = place
                joins[place] = join = found(made << ID_BITS | symbols[right], NOTHING)
                if join != NOTHING:
                    heappush(agenda, join >> ID_BITS << PLACE_BITS | place)
            else:
                joins[place] = NOTHING
            left = before[place]
            if left >= 0:
                joins[left] = join = found(symbols[left] << ID_BITS | made, NOTHING)
                if join != NOTHING:
                    heappush(agenda, join >> ID_BITS << PLACE_BITS | left)
        return [s for s in symbols if s is not None]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, and which of them the library encodes otherwise."""
        # The library itself puts one blank before each; a lone blank can't be asked for.
        for word, expected in zip(words, self.library.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)):
            ids = self.merge(word.decode("utf-8", "replace").replace(" ", SPACE))
            if min(ids) < 0:
                ids = [i for s in ids for i in ([s] if s >= 0 else [self.byte_ids[b] for b in chr(~s).encode()])]
            if ids != expected and word != b" ":
                self.unlike.add(word)
            self.known[word] = array(self.width, ids).tobytes()

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[bool]]:
        """Each text's ids, and whether the library gives the same ones."""
        split = [self.words.findall(b" " + t.replace(SPACE.encode(), b" ")) if t else [] for t in texts]
        if len(self.known) > KNOWN_LIMIT:
            self.known.clear()
            self.unlike.clear()
        new = list(set().union(*split).difference(self.known))
        for start in range(0, len(new), 4096):
            self._learn(new[start: start + 4096])
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.width) for words in split]
        same = [not self.unlike or self.unlike.isdisjoint(words) for words in split]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        return ids, same

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; each byte that is no UTF-8 becomes a replacement character."""
        silent = self.silent[ids]
        if silent.any():  # bytes on either side of a control id form no character
            edges = [0, *np.flatnonzero(silent), len(ids)]
            runs = [ids[a:b][~silent[a:b]] for a, b in zip(edges[:-1], edges[1:])]
        else:
            runs = [ids]
        text = "".join(b"".join(map(self.surface.__getitem__, r.tolist())).decode("utf-8", "each_byte") for r in runs)
        first = ids[~silent][:1]
        return text[int(self.opens_with_blank[first].any()):]


codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _path(model: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], model)


def encoder(model: str = "piece_bpe_32k.model", folder: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``ids`` (array of int) and ``as_library``.

    ``model`` is a SentencePiece BPE file in ``folder`` or where ``TOKENIZER_DIR`` points on
    each executor. The sentencepiece library encodes every new word of an Arrow batch as well;
    ``as_library`` says whether it gave the same ids for all words of the text. There are no
    begin and end ids. NULL and empty texts have no ids. Texts are never cut, whatever their
    length.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(_path(model, folder))
        for run in (run for texts in batches for run in chunks(texts.to_pylist())):
            ids, same = pieces.encode(run)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids, dtype=np.int32))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), pa.array(same, pa.bool_())], ["ids", "as_library"])

    encoded = F.arrow_udf(encode, "struct<ids:array<int>, as_library:boolean>").asNondeterministic()
    return lambda text: encoded(text.cast("binary"))


def decoder(model: str = "piece_bpe_32k.model", folder: str | None = None) -> Callable[[Column], Column]:
    """A function from a column of id arrays to their texts.

    Control ids are silent, and the blank that encoding puts before a text is left out again.
    NULL and empty arrays give an empty text, NULL ids within one are skipped.
    """
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(_path(model, folder))
        for lists in batches:
            if lists.values.null_count:
                lists = pa.array([[i for i in own or () if i is not None] for own in lists.to_pylist()], pa.list_(pa.int32()))
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            yield pa.array([pieces.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return F.arrow_udf(decode, "string")
