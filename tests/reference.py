"""Plain-Python versions of the topic jobs, used as brute-force references.

They read the Parquet files with pyarrow and loop over rows, so they share no
code with the Spark jobs they check.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import struct
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
EPOCH = dt.datetime(1970, 1, 1)


def parse_ts(text):
    if text is None or not TS_RE.match(text):
        return None
    try:
        return dt.datetime.strptime(text if "." in text else text + ".0", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def micros(t: dt.datetime) -> int:
    d = t - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def naive_utc(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _varint(b: bytes, p: int):
    shift, raw = 0, 0
    for _ in range(10):
        if p >= len(b):
            return None, p
        x = b[p]
        p += 1
        raw |= (x & 127) << shift
        shift += 7
        if x < 128:
            return (raw >> 1) ^ -(raw & 1), p
    return None, p


def decode_value(v):
    """(reason or None, [7 fields with the time as text] or None)."""
    if v is None:
        return "null_value", None
    if len(v) < 5:
        return "short_frame", None
    if v[0] != 0:
        return "bad_magic", None
    p, out = 5, []
    for kind in "ssdssss":
        if kind == "d":
            if p + 8 > len(v):
                return "undecodable", None
            out.append(struct.unpack("<d", v[p : p + 8])[0])
            p += 8
            continue
        n, p = _varint(v, p)
        if n is None or n < 0 or p + n > len(v):
            return "undecodable", None
        try:
            out.append(v[p : p + n].decode("utf-8"))
        except UnicodeDecodeError:
            return "undecodable", None
        p += n
    if p != len(v):
        return "undecodable", None
    if parse_ts(out[1]) is None:
        return "bad_timestamp", out
    return None, out


FIELDS = (
    "transaction_id",
    "transaction_timestamp",
    "transaction_amount",
    "sender_account",
    "receiver_account",
    "transaction_type",
    "transaction_status",
)


def inspected(folder: str) -> list[dict]:
    table = pq.read_table(f"{folder}/txn_messages.parquet").to_pylist()
    out = []
    for m in table:
        reason, fields = decode_value(m["value"])
        row = {
            "partition": m["partition"],
            "offset": m["offset"],
            "timestamp": naive_utc(m["timestamp"]),
            "message_key": m["key"].decode("utf-8", "replace") if m["key"] is not None else None,
            "reason": reason,
            "raw_time": fields[1] if fields else None,
        }
        if fields is not None:
            row.update(dict(zip(FIELDS, fields)))
            row["transaction_timestamp"] = parse_ts(fields[1])
            row["is_failed_transaction"] = 1 if fields[6] == "failed" else 0
        out.append(row)
    return out


def valid(folder: str) -> list[dict]:
    return [r for r in inspected(folder) if r["reason"] is None]


def deduplicated(folder: str) -> list[dict]:
    best = {}
    for r in valid(folder):
        k = (r["timestamp"], r["partition"], r["offset"])
        cur = best.get(r["transaction_id"])
        if cur is None or k < (cur["timestamp"], cur["partition"], cur["offset"]):
            best[r["transaction_id"]] = r
    return list(best.values())


def window_starts(t: dt.datetime, size: int, slide: int) -> list[int]:
    us = micros(t)
    last = us - us % (slide * 1_000_000)
    return [last - i * slide * 1_000_000 for i in range(size // slide)]


def windows(rows: list[dict], size: int = 60, slide: int = 30) -> dict:
    """(window start micros, sender) -> [count, amount sum, failed, ids]."""
    out = defaultdict(lambda: [0, 0.0, 0, []])
    for r in rows:
        for s in window_starts(r["transaction_timestamp"], size, slide):
            w = out[(s, r["sender_account"])]
            w[0] += 1
            w[1] += r["transaction_amount"]
            w[2] += r["is_failed_transaction"]
            w[3].append(r["transaction_id"])
    return out


def load_models(folder: str) -> dict:
    rows = pq.read_table(f"{folder}/kmeans_centres.parquet").to_pylist()
    models = defaultdict(dict)
    for r in rows:
        models[r["model_name"]][r["cluster"]] = r
    return models


def assign(model: dict, count, amount, failed):
    best = None
    for c in sorted(model):
        m = model[c]
        d = 0.0
        for x, centre, sigma in (
            (count, m["centre_count"], m["sigma_count"]),
            (amount, m["centre_amount"], m["sigma_amount"]),
            (failed, m["centre_failed"], m["sigma_failed"]),
        ):
            if sigma != 0:
                d += ((x - centre) / sigma) ** 2
        if best is None or d < best[0]:
            best = (d, c)
    return best[1], model[best[1]]["role"] == "fraud"


def verdicts(folder: str, model_name: str = "baseline", size: int = 60, slide: int = 30) -> dict:
    """transaction id -> (row, windows flagged)."""
    rows = deduplicated(folder)
    wins = windows(rows, size, slide)
    model = load_models(folder)[model_name]
    fraud = {k: assign(model, w[0], w[1], w[2])[1] for k, w in wins.items()}
    out = {}
    for r in rows:
        flagged = sum(fraud[(s, r["sender_account"])] for s in window_starts(r["transaction_timestamp"], size, slide))
        out[r["transaction_id"]] = (r, flagged)
    return out


def cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def epoch_seconds(t: dt.datetime) -> int:
    return math.floor(micros(t) / 1_000_000)
