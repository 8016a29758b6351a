"""Brute-force replay of update batches, one batch at a time, in pandas.

This is the plain sequential reading of the versioning rules, used to check the
closed-form Spark implementation on small tables.
"""

from __future__ import annotations

import re

import pandas as pd

PAYLOAD = ["data_category", "year", "source", "destination", "customer_type", "source_wind"]
_PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def parse_wind(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = str(v).strip()
    return float(t) if _PLAIN.match(t) else None


def effective(updates: pd.DataFrame) -> pd.DataFrame:
    u = updates.copy()
    u["source_wind"] = u["source_wind"].map(parse_wind)
    u = u.drop_duplicates()
    latest = u.groupby(["batch_id", "id"])["changed_at"].transform("max")
    eff = u[u["changed_at"] == latest]
    assert not eff.duplicated(["batch_id", "id"]).any(), "tie in latest change"
    return eff


def replay(base: list[dict], updates: pd.DataFrame, columns: list[str], upto=None):
    """Apply batches in order; returns (rows, per-batch (inserted, updated, deleted))."""
    rows = [dict(r) for r in base]
    history = {}
    eff = effective(updates)
    for b in sorted(eff["batch_id"].unique()):
        if upto is not None and b > upto:
            break
        ins = upd = dele = 0
        for _, ch in eff[eff["batch_id"] == b].iterrows():
            hits = [r for r in rows if r["id"] == ch["id"]]
            if ch["op"] == "DELETE":
                dele += len(hits)
                rows = [r for r in rows if r["id"] != ch["id"]]
            elif hits:
                upd += len(hits)
                for r in hits:
                    for c in PAYLOAD:
                        r[c] = None if pd.isna(ch[c]) else ch[c]
            else:
                ins += 1
                new = {c: None for c in columns}
                new["id"] = ch["id"]
                for c in PAYLOAD:
                    new[c] = None if pd.isna(ch[c]) else ch[c]
                rows.append(new)
        history[int(b)] = (ins, upd, dele)
    return rows, history
