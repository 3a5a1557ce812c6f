"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from txnwatch.llm import lexical_search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scored += [(-score, i is None, i or 0)] if score else []
        found |= {(item, rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.fixture
def tables():
    dice = random.Random(5)
    words = [f"w{k}" for k in range(90)] + ["Été", "漢字", "x9"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, " ".join(dice.choices(words, weights, k=dice.randrange(1, 60)))) for i in range(400)]
    docs += [(i, docs[7][1].upper()) for i in range(900, 960)]  # many equal scores
    docs += [(None, docs[7][1]), (3, docs[3][1]), (1000, None), (1001, ""), (1002, " .,- "), (1003, "w1 " * 5000)]
    items = [(k, " ".join(dice.choices(words, k=dice.randrange(1, 12)))) for k in range(30)]
    items += [(50, docs[7][1]), (51, " ".join(words)), (52, None), (53, "nowhere else"), (54, "W1, w1; w1"), (None, "w2")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCUMENTS": 20}, {"PORTION_BYTES": 500, "_MASK_BITS": 3}])
def test_search(spark, tables, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    documents = spark.createDataFrame([(i, t, 0, "clash") for i, t in docs], "doc_id long, text string, score int, item_id string").repartition(4)
    got = lexical_search.search_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == best_documents(docs, items, 10) and len(rows) == len(set(rows))


def test_search_in_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(tables, ("doc_id", "item_id")))
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs.where("text is null"), items).count() == 0
