"""Find credentials in texts and tell live-looking ones from widely copied examples.

Candidates are found text by text. Then the whole collection is asked how many
documents and how many owners each candidate value has: a key that many owners hold was
copied from a manual, one that a single owner holds looks live.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.session import broadcast_if_bounded, materialize

# A value that more owners than this hold is an example.
MAX_OWNERS = 2
MASK = "[credential]"
KINDS = ("assign", "access", "hex", "key", "opaque")
FOUND = "array<struct<start:int, kind:string, end:int, value:string, value_start:int, random:boolean>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Published formats of service tokens: code hosts, chat, payment, cloud, signed web tokens, private key blocks.
_KEY = re.compile(r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
                  r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
                  r"|-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{32,}")
_KEY_STARTS = (b"gh", b"xox", b"k_live_", b"AIza", b"eyJ", b"PRIVATE KEY")
_HEX_RUN = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_OPAQUE_RUN = bytes(120 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))


def looks_random(value: str) -> bool:
    """Whether a value mixes letters with digits, or changes case again and again, as no word does."""
    mixed = re.search("[A-Za-z]", value) and re.search("[0-9]", value) and len(set(value)) >= 6
    return bool(mixed) or len(re.findall("[a-z][A-Z]", value)) >= 3


def candidates(text: str | None) -> list[tuple[int, str, int, str, int, bool]]:
    """``(start, kind, end, hash of the value, its start, whether it looks random)`` of each candidate, in code points, by start and then kind.

    Only values after a keyword can be plain words; all other kinds count as random.

    Cheap searches over the bytes decide which patterns are worth running.
    """
    raw = (text or "").encode("utf-8", "replace")
    lower, found = raw.lower(), []
    if any(word in lower for word in (b"passw", b"secret", b"token", b"api")):
        found += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    if b"x" * 24 in raw.translate(_HEX_RUN):
        found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = [(a, b) for _, a, b, _ in found]
    added = []
    if any(start in raw for start in _KEY_STARTS):
        added += [("key", *m.span(), m[0]) for m in _KEY.finditer(text)]
    if b"x" * 32 in raw.translate(_OPAQUE_RUN):
        added += [("opaque", *m.span(), m[0]) for m in _OPAQUE.finditer(text)
                  if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and len(re.findall("[0-9]", m[0])) >= 3]
    for kind, a, b, value in added:
        if all(b <= c or a >= d for c, d in taken):
            taken.append((a, b))
            found.append((kind, a, b, value))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [(a, kind, b, hashlib.sha256(value.encode()).hexdigest(), b - len(value), kind != "assign" or looks_random(value)) for kind, a, b, value in found]


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source") -> DataFrame:
    """One row per input row: ``doc_id``, ``text_key`` (hash of the text) and ``spans`` in order of place.

    A span has ``start``, ``kind``, ``end`` (exclusive, code points), ``documents`` and
    ``owners`` (how many hold the value), and ``live``: at most two owners do. NULL and
    empty texts have no spans; a NULL owner is not counted. Other columns are ignored.
    """
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(candidates, na_action=None)

    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                        F.col(owner_column).alias("owner"), F.xxhash64(text_column).alias("text_key"),
                        search(text_column).alias("found"))
    found = materialize(found, docs.sparkSession, "credential_candidates")
    each = found.select("row", "doc_id", "owner", F.inline("found"))
    held = each.groupBy("value").agg(F.count_distinct("doc_id").alias("documents"), F.count_distinct("owner").alias("owners"))
    span = F.struct("start", F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("order"), "kind", "end", "value_start", "random", "documents", "owners",
                    (F.col("owners") <= MAX_OWNERS).alias("live"))
    spans = each.join(held, "value").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return (found.select("row", "doc_id", "text_key").join(spans, "row", "left")
            .select("doc_id", "text_key", F.coalesce("spans", nothing).alias("spans")))


def mask_live_credentials(docs: DataFrame) -> DataFrame:
    """The documents with live-looking credentials replaced by ``[credential]``. ``n_chars`` follows the text.

    Only the value is replaced, not the keyword before it. Examples stay, and so do plain words after a
    keyword, as in "the secret: patience".
    """
    live = find_credentials(docs).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
                                         F.filter("spans", lambda s: s["live"] & s["random"]).alias("__spans"))
    live = live.where(F.size("__spans") > 0).dropDuplicates(["__id", "__key"])
    live = broadcast_if_bounded(materialize(live, docs.sparkSession, "live_credentials"))
    # Copies the text between spans and puts one mask for each run of overlapping spans.
    rest = F.lit(2**31 - 1)
    masked = F.aggregate(
        "__spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["value_start"] < done["at"], done["text"]).otherwise(
                F.concat(done["text"], F.substring("text", done["at"] + 1, s["value_start"] - done["at"]), F.lit(MASK))).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, rest)))
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left")
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked)
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
