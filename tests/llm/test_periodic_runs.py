"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from txnwatch.llm import periodic_runs
from txnwatch.llm.words import mix


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, found by comparing all words one period apart."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(least, 2 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def runs_of(texts: list[list[int]], least: int) -> list[list[tuple[int, int, int]]]:
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    start, end, period = periodic_runs.find_periods(mix(np.array(sum(texts, []), np.uint64)), text, least)
    first = np.cumsum([0, *map(len, texts)])
    return [[(int(a - first[k]), int(b - a), int(p)) for a, b, p in zip(start, end, period) if text[a] == k] for k in range(len(texts))]


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_of_random_words(letters):
    dice = random.Random(letters)
    texts = [[dice.randrange(letters) for _ in range(dice.randrange(60))] for _ in range(300)]
    for text in texts[::2]:  # stretches that repeat with any period, next to each other and cut short
        for _ in range(3):
            root = text[: dice.randrange(1, 12)]
            text += (root * 4)[: dice.randrange(1, 40)]
    for least in (2, 12):
        assert runs_of(texts, least) == [all_runs(t, least) for t in texts]


def test_runs_of_fibonacci_words():
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    double = [0 if bin(k).count("1") % 2 else 1 for k in range(256)]
    texts = [b, double, [0, 1] * 150 + [0] + [0, 1] * 150, [7] * 1000]
    assert runs_of(texts, 2) == [all_runs(t, 2) for t in texts]


def test_runs_and_collapsed_text(spark):
    rows = [(1, "x a b c\na b c a b c  a b c a b y"), (2, None), (3, ""), (4, " \t\n"), (5, "a " * 11), (6, "a " * 12), (6, "a " * 12), (None, "A a " * 9 + "é")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, periodic string")
    got = periodic_runs.with_periodic_runs(docs.repartition(3))
    assert got.columns == ["doc_id", "text", "periodic"]
    found = sorted((r.doc_id or 0, r.text or "", [tuple(run) for run in r.periodic.runs], r.periodic.collapsed) for r in got.collect())
    wanted = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 12)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        wanted.append((i or 0, text or "", runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert found == sorted(wanted)
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_digests(docs.where("doc_id = 1")).collect()] == [(1, 1, 14, 3, 4666)]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
