"""The transaction message wire format, as Spark column expressions.

A message value is one frame: byte 0 is the magic byte 0, bytes 1-4 hold the
schema id big-endian, and the rest is one binary record of the seven
transaction fields in order.  Each string field is a zig-zag varint of its
UTF-8 byte length followed by the bytes; the amount is an IEEE double stored as
8 bytes little-endian.

Encoding is built from built-in functions (``encode``, ``hex``/``unhex``,
bit operations), so it runs inside whole-stage code generation.  Decoding has
to walk the record - each field's position depends on the lengths before it -
so the positions are found per Arrow batch with vectorised numpy and the
JVM then validates UTF-8 and casts the strings.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StructField, StructType

HEADER_BYTES = 5
MAGIC_BYTE = 0
# A length prefix is a 64-bit varint, so it may take 10 bytes, padded ones included.
MAX_VARINT_BYTES = 10
# The longest string a column holds has 2**31 - 1 bytes; its prefix takes 5.
WRITTEN_VARINT_BYTES = 5

STRING_FIELDS = (
    "transaction_id",
    "transaction_timestamp",
    "sender_account",
    "receiver_account",
    "transaction_type",
    "transaction_status",
)
AMOUNT_FIELD = "transaction_amount"
# Record layout in wire order: (field, kind).
RECORD_LAYOUT = (
    ("transaction_id", "string"),
    ("transaction_timestamp", "string"),
    ("transaction_amount", "double"),
    ("sender_account", "string"),
    ("receiver_account", "string"),
    ("transaction_type", "string"),
    ("transaction_status", "string"),
)


_MANTISSA_MASK = (1 << 52) - 1
_HIDDEN_BIT = 1 << 52
_SIGN_BIT = -(1 << 63)


# ---------------------------------------------------------------- reading bytes


def _binary_parts(values: pa.Array):
    """Validity (bool), start and end byte offsets, and the data bytes of a binary array."""
    values = values.cast(pa.large_binary())
    n = len(values)
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64, count=n + 1, offset=values.offset * 8)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    if data.size == 0:
        data = np.zeros(1, np.uint8)
    present = values.is_valid().to_numpy(zero_copy_only=False)
    return present, offsets[:-1], offsets[1:], data


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ok: np.ndarray) -> pa.Array:
    """Binary array of data[start:start+length] per row; null where not ``ok``."""
    lengths = np.where(ok, lengths, 0)
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    index = np.arange(offsets[-1], dtype=np.int64) + np.repeat(np.where(ok, starts, 0) - offsets[:-1], lengths)
    validity = pa.py_buffer(np.packbits(ok, bitorder="little"))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [validity, pa.py_buffer(offsets), pa.py_buffer(data[index])]
    )


def decode_arrays(values: pa.Array) -> dict[str, pa.Array]:
    """Locate the record fields of a batch of framed values, vectorised over rows.

    Returns ``ok`` (the bytes after the 5-byte header hold exactly one
    complete record), the amount as a double, and each string field as raw
    bytes (UTF-8 is checked afterwards, in the JVM).  Each step advances a
    whole column of read positions at once: no Python loop over rows.
    """
    present, begin, end, data = _binary_parts(values)
    ok = present & (end - begin >= HEADER_BYTES)
    pos = begin + HEADER_BYTES
    out: dict[str, pa.Array] = {}

    def byte(p: np.ndarray) -> np.ndarray:
        inside = ok & (p < end)
        return np.where(inside, data[np.where(inside, p, 0)].astype(np.int64), -1)

    for field, kind in RECORD_LAYOUT:
        if kind == "double":
            ok = ok & (pos + 8 <= end)
            bits = np.zeros(len(pos), dtype=np.uint64)
            for k in range(8):
                bits |= data[np.where(ok, pos + k, 0)].astype(np.uint64) << np.uint64(8 * k)
            out[field] = pa.array(bits.view(np.float64), mask=~ok)
            pos = pos + 8
            continue
        raw = np.zeros(len(pos), dtype=np.int64)
        size = np.zeros(len(pos), dtype=np.int64)
        done = np.zeros(len(pos), dtype=bool)
        for k in range(MAX_VARINT_BYTES):
            b = byte(pos + k)
            take = ~done & (b >= 0)
            raw |= np.where(take, (b & 127) << (7 * k), 0)
            last = take & (b < 128)
            size = np.where(last, k + 1, size)
            done |= last | (b < 0)
            if done.all():
                break
        length = (raw >> 1) ^ -(raw & 1)
        start = pos + size
        ok = ok & (size > 0) & (length >= 0) & (start + length <= end)
        out[field] = (start, length)
        pos = np.where(ok, start + length, pos)
    ok = ok & (pos == end)
    for field, kind in RECORD_LAYOUT:
        if kind == "string":
            start, length = out[field]
            out[field] = _slices(data, start, length, ok)
    out["ok"] = pa.array(ok)
    return out


def decode_record(df: DataFrame, value: str = "value", prefix: str = "_rec") -> DataFrame:
    """Decode the record after the 5-byte header of column ``value``.

    Adds ``<prefix>_ok`` (true when the bytes hold exactly one complete record
    with valid UTF-8 strings) and one column per record field, named after the
    field; the event time stays text.  Field columns are null when the record
    does not decode.  Frame checks (null, short, magic) are left to the caller.

    Field positions depend on the lengths before them, so they are found per
    Arrow batch with vectorised numpy (``mapInArrow``); UTF-8 validation and
    the string casts then run as JVM expressions.
    """
    names = list(df.columns)
    value_index = names.index(value)
    ok_col = f"{prefix}_ok"
    raw_names = {f: f"{prefix}_{f}_raw" for f, kind in RECORD_LAYOUT if kind == "string"}
    amount_col = f"{prefix}_{AMOUNT_FIELD}"
    out_schema = StructType(
        list(df.schema.fields)
        + [StructField(ok_col, BooleanType())]
        + [StructField(raw_names[f], BinaryType()) for f, kind in RECORD_LAYOUT if kind == "string"]
        + [StructField(amount_col, DoubleType())]
    )

    def decode_batches(batches):
        for batch in batches:
            located = decode_arrays(batch.column(value_index))
            arrays = list(batch.columns) + [located["ok"]]
            arrays += [located[f].cast(batch.column(value_index).type) for f, kind in RECORD_LAYOUT if kind == "string"]
            arrays.append(located[AMOUNT_FIELD])
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    located = df.mapInArrow(decode_batches, out_schema)
    ok = F.col(ok_col)
    for raw_col in raw_names.values():
        ok = ok & F.is_valid_utf8(F.col(raw_col))
    ok = F.coalesce(ok, F.lit(False))
    fields = {}
    for field, kind in RECORD_LAYOUT:
        if kind == "double":
            fields[field] = F.when(ok, F.col(amount_col))
        else:
            fields[field] = F.when(ok, F.col(raw_names[field]).cast("string"))
    fields[ok_col] = ok
    return located.withColumns(fields).drop(amount_col, *raw_names.values())


def frame_byte0(data: Column) -> Column:
    """Value of the first byte; null for an empty or null value."""
    return F.when(F.octet_length(data) >= 1, F.conv(F.hex(data.substr(1, 1)), 16, 10).cast("int"))


# ---------------------------------------------------------------- writing bytes


def varint_bytes(n: Column) -> Column:
    """Unsigned base-128 varint of a non-negative long, low groups first."""
    size = None
    for k in range(1, WRITTEN_VARINT_BYTES):
        cond = n < F.lit(1 << (7 * k)).cast("long")
        size = F.when(cond, F.lit(k)) if size is None else size.when(cond, F.lit(k))
    size = size.otherwise(F.lit(WRITTEN_VARINT_BYTES))
    parts = []
    for k in range(WRITTEN_VARINT_BYTES):
        group = F.shiftright(n, 7 * k).bitwiseAND(F.lit(127))
        byte = group.bitwiseOR(F.when(size > F.lit(k + 1), F.lit(128)).otherwise(F.lit(0)))
        parts.append(F.when(size > F.lit(k), F.lpad(F.hex(byte), 2, "0")))
    return F.unhex(F.concat_ws("", *parts))


def encode_string(text: Column) -> Column:
    """Length-prefixed UTF-8 bytes of a string field."""
    data = F.encode(text, "UTF-8")
    return F.concat(varint_bytes(F.octet_length(data).cast("long") * F.lit(2)), data)


def double_to_bits(x: Column) -> Column:
    """The IEEE-754 bit pattern of a double, computed exactly.

    The binary exponent is estimated with ``log2`` and corrected by exact
    comparisons with powers of two; scaling by powers of two is exact.
    """
    a = F.abs(x)
    # Zero keeps its sign only in its text form ("-0.0"); other values compare.
    negative = F.when(x == F.lit(0.0), x.cast("string").startswith("-")).otherwise(x < F.lit(0.0))
    finite = (a > F.lit(0.0)) & (a < F.lit(float("inf")))
    e0 = F.when(finite, F.floor(F.log2(a))).cast("int")
    e1 = (
        e0
        - F.when(F.pow(F.lit(2.0), e0.cast("double")) > a, F.lit(1)).otherwise(F.lit(0))
        + F.when(F.pow(F.lit(2.0), (e0 + F.lit(1)).cast("double")) <= a, F.lit(1)).otherwise(F.lit(0))
    )
    biased = e1 + F.lit(1023)
    two_52 = F.lit(float(1 << 52))
    subnormal_m = (a * F.pow(F.lit(2.0), F.lit(537.0)) * F.pow(F.lit(2.0), F.lit(537.0))).cast("long")
    normal_m = ((a / F.pow(F.lit(2.0), e1.cast("double")) - F.lit(1.0)) * two_52).cast("long")
    magnitude_bits = (
        F.when(F.isnan(x), F.lit(0x7FF8000000000000).cast("long"))
        .when(a == F.lit(float("inf")), F.lit(0x7FF0000000000000).cast("long"))
        .when(a == F.lit(0.0), F.lit(0).cast("long"))
        .when(biased <= F.lit(0), subnormal_m)
        .otherwise(F.shiftleft(biased.cast("long"), 52).bitwiseOR(normal_m))
    )
    return F.when(
        negative & ~F.isnan(x), magnitude_bits.bitwiseOR(F.lit(_SIGN_BIT).cast("long"))
    ).otherwise(magnitude_bits)


def double_le_bytes(x: Column) -> Column:
    h = F.lpad(F.hex(double_to_bits(x)), 16, "0")
    return F.unhex(F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(8))]))


def frame_header(schema_id: int) -> Column:
    if not 0 <= schema_id < 2**31:
        raise ValueError("schema id must fit in 4 bytes")
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def encode_value(fields: dict[str, Column], schema_id: int) -> Column:
    """Framed message value for the seven record fields (all non-null).

    ``fields['transaction_timestamp']`` must already be text.
    """
    parts = [frame_header(schema_id)]
    for field, kind in RECORD_LAYOUT:
        if kind == "double":
            parts.append(double_le_bytes(fields[field].cast("double")))
        else:
            parts.append(encode_string(fields[field]))
    return F.concat(*parts)


def encode_key(transaction_id: Column) -> Column:
    return F.encode(transaction_id, "UTF-8")
