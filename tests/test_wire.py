"""The message codec: exact bytes, exact doubles, length prefixes and bad frames."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from tests.reference import decode_value
from txnwatch.functions import wire
from txnwatch.operators.decode import inspect_messages, quarantined
from txnwatch.operators.publish import encode_messages, publish

RECORD = "transaction_id string, transaction_timestamp string, transaction_amount double, sender_account string, receiver_account string, transaction_type string, transaction_status string"

# Frame of a documented example message: magic 0, schema id 1, record of t1.
GOLDEN_T1 = bytes.fromhex(
    "00" "00000001"
    "04" "7431"
    "34" "323032342d30312d30312030303a30303a30352e303030303030"
    "0000000000205940"
    "1c" "6163636f756e742d303030303031"
    "1c" "6163636f756e742d303030303039"
    "10" "7472616e73666572"
    "12" "636f6d706c65746564"
)


def _messages(spark, values):
    schema = StructType(
        [StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("partition", IntegerType())]
    )
    df = spark.createDataFrame([(None, v, i) for i, v in enumerate(values)], schema)
    return df.select(
        "key",
        "value",
        F.lit("t").alias("topic"),
        "partition",
        F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def test_encode_matches_documented_bytes(spark):
    rows = spark.createDataFrame(
        [("t1", "2024-01-01 00:00:05.000000", 100.5, "account-000001", "account-000009", "transfer", "completed")],
        RECORD,
    )
    out = encode_messages(rows, 1).collect()
    assert bytes(out[0]["value"]) == GOLDEN_T1
    assert bytes(out[0]["key"]) == b"t1"


def test_decode_documented_bytes(spark):
    got = inspect_messages(_messages(spark, [GOLDEN_T1])).collect()[0]
    assert got["reject_reason"] is None
    assert got["transaction_id"] == "t1"
    assert got["transaction_amount"] == 100.5
    assert got["event_time_text"] == "2024-01-01 00:00:05.000000"
    assert got["sender_account"] == "account-000001"
    assert got["transaction_status"] == "completed"
    assert got["is_failed_transaction"] == 0


def test_doubles_round_trip_bit_for_bit(spark):
    values = [
        0.0,
        -0.0,
        5e-324,
        -2.2250738585072014e-308,
        2.2250738585072009e-308,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        100.5,
        0.1,
        -480.41,
        915397106.11,
        1.0,
        2.0,
        0.5,
        3.0000000000000004,
        1e-300,
        123456789.123456789,
    ]
    rows = spark.createDataFrame(
        [(f"id{i}", "2026-03-05 00:00:00", v, "s", "r", "transfer", "completed") for i, v in enumerate(values)],
        RECORD,
    )
    encoded = encode_messages(rows, 1).collect()
    for v, r in zip(values, sorted(encoded, key=lambda r: int(bytes(r["key"])[2:]))):
        reason, fields = decode_value(bytes(r["value"]))
        assert reason is None
        assert struct.pack("<d", fields[2]) == struct.pack("<d", v)
    decoded = wire.decode_record(encode_messages(rows, 1), "value").collect()
    got = {bytes(r["key"]).decode(): r["transaction_amount"] for r in decoded}
    for i, v in enumerate(values):
        assert struct.pack("<d", got[f"id{i}"]) == struct.pack("<d", v)


def test_nan_amount_round_trips(spark):
    rows = spark.createDataFrame([("n", "2026-03-05 00:00:00", float("nan"), "s", "r", "t", "c")], RECORD)
    r = wire.decode_record(encode_messages(rows, 1), "value").collect()[0]
    assert r["_rec_ok"] and math.isnan(r["transaction_amount"])


def test_length_prefix_boundaries_and_unicode(spark):
    lengths = [0, 1, 63, 64, 65, 8191, 8192, 100_000]
    texts = ["x" * n for n in lengths] + ["dépôt", " payment ", "日本語テキスト", "a\nb\"c,d"]
    rows = spark.createDataFrame(
        [(f"id{i}", "2026-03-05 00:00:00.5", 1.0, t, "r", "transfer", "completed") for i, t in enumerate(texts)],
        RECORD,
    )
    decoded = {r["transaction_id"]: r for r in wire.decode_record(encode_messages(rows, 7), "value").collect()}
    for i, t in enumerate(texts):
        r = decoded[f"id{i}"]
        assert r["_rec_ok"]
        assert r["sender_account"] == t


def test_schema_id_is_written_big_endian(spark):
    rows = spark.createDataFrame([("a", "2026-03-05 00:00:00", 1.0, "s", "r", "t", "c")], RECORD)
    value = bytes(encode_messages(rows, 258).collect()[0]["value"])
    assert value[:5] == bytes([0, 0, 0, 1, 2])


def test_bad_frames_get_one_reason_each(spark):
    good = GOLDEN_T1
    # Deliberately corrupted frames, made up for this test.
    bad_utf8 = good[:6] + b"\xff" + good[7:]
    frames = {
        "null": None,
        "short": b"\x00\x00\x00",
        "magic": b"\x01" + good[1:],
        "cut": good[:-3],
        "extra": good + b"\x00",
        "utf8": bad_utf8,
        "negative_length": good[:5] + b"\x03" + good[6:],
        "empty_record": good[:5],
        "bad_time": good.replace(b"2024-01-01 00:00:05.000000", b"2024-02-30 00:00:05.000000"),
        "schema_2": good[:4] + b"\x02" + good[5:],
    }
    want = {
        "null": "null_value",
        "short": "short_frame",
        "magic": "bad_magic",
        "cut": "undecodable",
        "extra": "undecodable",
        "utf8": "undecodable",
        "negative_length": "undecodable",
        "empty_record": "undecodable",
        "bad_time": "bad_timestamp",
        "schema_2": None,
    }
    names = list(frames)
    got = inspect_messages(_messages(spark, [frames[n] for n in names])).orderBy("partition").collect()
    for name, row in zip(names, got):
        assert row["reject_reason"] == want[name], name
        assert decode_value(frames[name])[0] == want[name], name
    q = {r["partition"]: r for r in quarantined(inspect_messages(_messages(spark, [frames[n] for n in names]))).collect()}
    assert len(q) == sum(1 for v in want.values() if v is not None)
    bad_time = [r for r in q.values() if r["reason"] == "bad_timestamp"]
    assert bad_time and bad_time[0]["transaction_id"] == "t1"
    assert all(r["transaction_id"] is None for r in q.values() if r["reason"] != "bad_timestamp")


def test_publish_to_folder_counts_skipped_rows(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", "2026-03-05 00:00:00", 1.0, "s", "r", "t", "c"), ("b", None, 2.0, "s", "r", "t", "c")], RECORD
    )
    report = publish(rows, 1, folder=str(tmp_path / "out"))
    assert (report.written, report.skipped) == (1, 1)
    sent = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [bytes(r["key"]) for r in sent] == [b"a"]


def test_fail_on_reject_stops_the_run(spark):
    import pytest

    good = inspect_messages(_messages(spark, [GOLDEN_T1]), fail_on_reject=True).collect()
    assert good[0]["reject_reason"] is None
    with pytest.raises(Exception, match="rejected message"):
        inspect_messages(_messages(spark, [GOLDEN_T1, b"\x00"]), fail_on_reject=True).collect()


def test_quarantine_table_keeps_raw_bytes(spark, tmp_path):
    from txnwatch.operators.decode import write_quarantine

    # Made-up broken frames for this test.
    frames = [GOLDEN_T1, b"\x07bad", None]
    write_quarantine(_messages(spark, frames), str(tmp_path / "q"))
    got = {r["partition"]: r for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert set(got) == {1, 2}
    assert bytes(got[1]["value"]) == b"\x07bad" and got[1]["reason"] == "short_frame"
    assert got[2]["value"] is None and got[2]["reason"] == "null_value"


def test_padded_length_prefix_is_valid():
    import pyarrow as pa

    from txnwatch.functions.wire import decode_arrays

    texts = [b"id", b"2026-03-02 00:00:00", b"a", b"b", b"transfer", b"ok"]
    padded = [bytes([0x80 | 2 * len(t), 0x80, 0x80, 0x80, 0x80, 0x00]) + t for t in texts]
    record = padded[0] + padded[1] + b"\0" * 8 + b"".join(padded[2:])
    assert decode_arrays(pa.array([b"\0\0\0\0\1" + record, b"\0\0\0\0\1" + record[:-1]], pa.binary()))["ok"].to_pylist() == [True, False]
