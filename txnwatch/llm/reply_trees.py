"""Training conversations from reply trees.

Messages that answer each other form trees.  Self-joins list the paths from root to leaf, the best-scored path of each tree is
chosen, and its messages become one formatted conversation with a mask of the text to learn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.session import stage

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"
_MARK = re.compile(r"<(\\*/?turn)")
_ESCAPED_MARK = re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like a turn mark, escaped ones included."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1", text)


def format_turns(turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and (start, length) of the learned texts in it, in code points.

    A null role or text is empty.  Line breaks in a role are written as ``%0A``.
    """
    parts, learned, at = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape((role or '').replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text or "")
        if role == LEARNED_ROLE:
            learned.append((at + len(head), len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), learned


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that :func:`format_turns` wrote."""
    return [(unescape(r).replace("%0A", "\n").replace("%25", "%"), unescape(t)) for r, t in _TURN.findall(formatted)]


def _runs(nodes: DataFrame) -> DataFrame:
    """Join every message to the head of its run, a stretch of the tree without branches.

    Pointer jumping doubles the distance that each self-join covers, so long chains take few joins.  Messages whose parents form a
    ring have no root; they are left out.
    """
    spark = nodes.sparkSession
    answers = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_answers")).where("id is not null")
    known = nodes.join(answers, "id", "left").withColumn("n_answers", F.coalesce("n_answers", F.lit(0)))
    parents = known.select(F.col("id").alias("parent"), F.col("n_answers").alias("siblings"))
    placed = known.join(parents, "parent", "left").withColumn("is_head", F.coalesce(F.col("siblings") != 1, F.lit(True)))
    moved = F.when(F.col("is_head"), 0).otherwise(1).cast("long")
    state = placed.select(
        "tree", "id", "n_answers", "score", F.when(F.col("siblings").isNotNull(), F.col("parent")).alias("parent"),
        F.when(F.col("is_head"), F.col("id")).otherwise(F.col("parent")).alias("head"), moved.alias("distance"),
    )
    state = stage(spark, state, "runs")
    for _ in range(max(state.count(), 2).bit_length() + 1):
        above = state.select(F.col("id").alias("head"), F.col("head").alias("next"), F.col("distance").alias("more"))
        state = stage(
            spark,
            state.drop("more").join(above, "head").select("tree", "id", "n_answers", "score", "parent", F.col("next").alias("head"), (F.col("distance") + F.col("more")).alias("distance"), "more"),
            "runs",
        )
        if not state.where("more > 0").take(1):
            return state.drop("more")
    heads = state.where("distance = 0").select(F.col("id").alias("head"))
    return state.drop("more").join(heads, "head", "left_semi")


def reply_paths(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All root-to-leaf paths of ``messages`` (tree, id, parent, score), and the runs they consist of.

    ``id`` is unique over all trees; a message without a known parent is a root.  Null scores count as 0.  Paths have tree,
    score (the mean over their messages) and path (heads of runs from the root on).  Every self-join
    adds one run to each open path, so there are as many joins as branchings on the deepest path.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    members = _runs(nodes)
    runs = members.groupBy("head").agg(
        F.first("tree").alias("tree"), F.sum("score").alias("run_score"), F.count(F.lit(1)).alias("run_length"),
        F.min("n_answers").alias("n_answers"), F.max(F.when(F.col("distance") == 0, F.col("parent"))).alias("parent"),
    )
    above = members.select(F.col("id").alias("parent"), F.col("head").alias("last"))
    runs = stage(spark, runs.join(above, "parent", "left").select("head", "tree", "run_score", "run_length", "n_answers", "last"), "reply-runs")
    added = runs.select("last", F.col("head").alias("added"), "run_score", "run_length", "n_answers")
    open_paths = runs.where("last is null").select(
        "tree", F.col("head").alias("last"), F.array("head").alias("path"), F.col("run_score").alias("total"), F.col("run_length").alias("length"), "n_answers"
    )
    done = []
    while True:
        open_paths = stage(spark, open_paths, "reply-paths")
        done.append(open_paths.where("n_answers = 0"))
        if not open_paths.where("n_answers > 0").take(1):
            break
        open_paths = open_paths.where("n_answers > 0").drop("n_answers").join(added, "last").select(
            "tree", F.col("added").alias("last"), F.concat("path", F.array("added")).alias("path"),
            (F.col("total") + F.col("run_score")).alias("total"), (F.col("length") + F.col("run_length")).alias("length"), "n_answers",
        )
    paths = done[0]
    for more in done[1:]:
        paths = paths.unionAll(more)
    return paths.select("tree", (F.col("total") / F.col("length")).alias("score"), "path"), members.select("id", "head", "distance")


def best_conversations(messages: DataFrame) -> DataFrame:
    """Format the best path of each tree of ``messages`` (tree, id, parent, role, text, score).

    Returns tree, conversation and learned (start and length of the texts to learn).  Of equally good paths, the one with the smaller ids wins.
    No messages give no conversations.
    """
    paths, members = reply_paths(messages)
    ranked = paths.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "path")))
    chosen = ranked.where("rank = 1").select("tree", F.posexplode("path").alias("run", "head"))
    turn = F.struct("run", "distance", "role", "text")
    turns = chosen.join(members, "head").join(messages.select("id", "role", "text"), "id").groupBy("tree").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "length": n} for a, n in learned] for _, learned in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in found], pa.string()), pa.array(spans, kind)], ["tree", "conversation", "learned"])

    return turns.mapInArrow(write, "tree long, conversation string, learned array<struct<start:long,length:long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Turns with the same number follow each other by role and text, null ones first.
    """
    numbered = stage(conversations.sparkSession, conversations.select("conv_id", "turn", "role", "text").withColumn("id", F.monotonically_increasing_id()), "messages")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "id")
    return numbered.select(F.col("conv_id").cast("long").alias("tree"), "id", F.lag("id").over(in_order).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and checksum of their turns, and of the text to learn."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse_turns(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in learned)
                rows.append((tree, len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return formatted.select("tree", "conversation", "learned").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
