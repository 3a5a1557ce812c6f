"""Text operators against brute force on small odd rows: nulls, empty texts, ties, repeats, clashing column names."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from txnwatch.llm import host_rules, jaccard_join, language_id, line_dedup, packing, reply_trees, separator_scan, sharding, suffix_search, token_table
from txnwatch.llm.tokenizing import default_tokenizer, encoder
from txnwatch.llm.words import mix

WORDS = [f"w{k}" for k in range(60)]
PASSAGE = " ".join(WORDS[10:24])
ROWS = [
    (1, " ".join(WORDS)), (2, " ".join([*WORDS[:-3], "x", "y", "z"])), (3, None), (4, ""), (5, "one two"), (6, "ONE  two\n"), (7, " \t "),
    (8, f"Before, {PASSAGE.upper()}! after"), (9, "shared line\n  SHARED line \nown\n\n"), (9, "shared line\n  SHARED line \nown\n\n"), (None, "shared line"),
    (11, "a b c d e " * 40), (12, "é ü ñ 漢字 <|endoftext|>  tail "), (13, "long " * 6000), (14, "#" * 30 + " & < >"),
]
SCHEMA = "doc_id long, text string, n_lines string, match string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash", "host") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_jaccard_components(docs, none):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect())
    lead = {2: 1, 6: 5}
    assert got == Counter((i, len(grams(t)), lead.get(i, i)) for i, t in ROWS)
    assert jaccard_join.similar_documents(none).count() == 0
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()} == {i for i, _ in ROWS} - {2, 6}


@pytest.mark.parametrize("lines_sent", [line_dedup.LINES_SENT, 0])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, none, keep_first, lines_sent, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_SENT", lines_sent)
    clean = line_dedup.drop_repeated_lines(docs, min_documents=3, keep_first=keep_first)
    left = {(r.doc_id, r.text) for r in clean.collect()}
    assert left == {(i, t) for i, t in ROWS if i not in (9, None)} | {(9, "own\n\n"), (None, left_of_null(keep_first))}
    assert clean.columns == [*docs.columns, "n_lines_", "n_dropped"]
    assert line_dedup.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("lines_sent", [line_dedup.LINES_SENT, 0])
def test_repeated_lines_equal_brute_force(spark, lines_sent, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_SENT", lines_sent)
    draw = random.Random(5)
    pool = ["", "  ", "Alpha ", "alpha", "\tbeta", "BETA", "gamma \u00c4", "gamma \u00e4", *map(str, range(60))]
    texts = {k: draw.choice([None, "", "\n".join(draw.choices(pool, k=draw.randrange(1, 30)))]) for k in range(300)}

    def keys(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]

    seen = Counter(key for text in texts.values() for key in set(keys(text)))
    gone = {key for key, n in seen.items() if key and n >= 25}
    assert 0 < len(gone) < len(seen)
    wanted = {}
    for k, text in texts.items():
        left = [line for line, key in zip((text or "").split("\n"), keys(text)) if key not in gone]
        wanted[k] = (text if len(left) == len(keys(text)) else "\n".join(left), len(keys(text)), len(keys(text)) - len(left))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    clean = line_dedup.drop_repeated_lines(docs, min_documents=25).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in clean} == wanted


def left_of_null(keep_first: bool) -> str:
    """A null doc_id sorts first, so that row is the one that keeps the line."""
    return "shared line" if keep_first else ""


def test_copies_reach_the_near_duplicate_search_whole(spark):
    lines = [" ".join(f"line{k}word{n}" for n in range(8)) for k in range(10)]
    whole, edited = "\n".join(lines), "\n".join([*lines[:-1], "another ending"])
    docs = spark.createDataFrame([*((k, whole) for k in range(12)), (12, edited), (13, edited)], "doc_id long, text string")
    clean = corpus_pipeline.line_dedup(spark, docs, "")
    assert {(r.doc_id, r.text) for r in clean.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, clean, "").collect()] == [0]


def test_repeated_lines_counted_once_per_text(spark):
    rows = [(1, "shared\na"), (2, "shared\na"), (3, "shared\nb"), (4, "shared\nb"), (5, "shared\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = line_dedup.drop_repeated_lines(docs, min_documents=3, keep_first=True, once_per_text=True)
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "shared\na", 2: "a", 3: "b", 4: "b", 5: "c"}
    assert line_dedup.drop_repeated_lines(docs, min_documents=4, once_per_text=True).where("n_dropped > 0").count() == 0


def test_contamination(docs, none, spark):
    benchmark = spark.createDataFrame([("a", PASSAGE), ("b", PASSAGE), ("c", None), (None, "one, two"), ("e", "")], "item_id string, text string")
    found = {r.doc_id: r.found for r in suffix_search.find_contamination(docs, benchmark, "found").collect()}
    assert (found[8].n_hit, found[8].items) == (14, ["a", "b"]) and found[8].spans[0].start == 1
    assert {i for i, m in found.items() if m.n_hit} == {1, 2, 5, 6, 8}
    assert suffix_search.find_contamination(none, benchmark, "found").count() == 0
    assert suffix_search.drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)


def test_contamination_in_several_passes(docs, spark, monkeypatch):
    benchmark = spark.createDataFrame([(str(k), " ".join(WORDS[k : k + 12])) for k in range(0, 48, 6)], "item_id string, text string")
    whole = sorted(map(str, suffix_search.find_contamination(docs, benchmark, "found").select("doc_id", "found").collect()))
    monkeypatch.setattr(suffix_search, "PORTION_BYTES", 150)
    assert sorted(map(str, suffix_search.find_contamination(docs, benchmark, "found").select("doc_id", "found").collect())) == whole


def test_packing_and_token_table(docs, none, spark, tmp_path):
    encode = encoder(default_tokenizer()).encode
    wanted = Counter()
    for i, t in ROWS:
        ids = encoder(default_tokenizer()).tokenizer.encode(t or "", add_special_tokens=False).ids
        assert encode(t) == b"".join(x.to_bytes(4, "little") for x in ids)
        wanted[i] += len(ids) + 1
    sequences, lengths = defaultdict(list), Counter()
    for p in packing.pack_documents(docs, default_tokenizer()).collect():
        sequences[p.sequence_id].append((p.offset, p.length))
        lengths[p.doc_id] += p.length
    assert lengths == wanted
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(wanted.values()) // 2048)
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    token_table.write_token_table(docs, str(tmp_path / "orc"), default_tokenizer())
    table = token_table.read_token_table(spark, str(tmp_path / "orc"))
    positions = sorted(token_table.token_positions(table).collect(), key=lambda r: r.start)
    assert [r.start for r in positions] == [sum(p.n_tokens for p in positions[:k]) for k in range(len(positions))]
    assert positions[0].doc_id is None and [r.doc_id for r in positions[1:]] == sorted(i for i, _ in ROWS if i)
    assert next(r.ids_crc32 for r in positions if r.doc_id == 5) == zlib.crc32(encode("one two") + bytes(4))


def test_separator_scan_joins_documents_across_blocks(spark, tmp_path):
    end = separator_scan.END_ID
    stream = [5, 6, end, end, 7, 8, 9, 10, 11, end, 12]  # made-up ids; the last document is unfinished
    for k, (a, b) in enumerate([(0, 2), (2, 5), (5, 5), (5, 7), (7, 11)]):
        (tmp_path / f"part-{k}").write_bytes(b"".join(x.to_bytes(2, "little") for x in stream[a:b]))
    got = sorted(map(tuple, separator_scan.count_tokens(spark, str(tmp_path)).collect()))
    assert got == [(0, 0, 3), (1, 3, 1), (2, 4, 6), (3, 10, 1)]


def test_languages_and_rules(docs, none):
    filters = language_id.LanguageFilters.build([])
    assert {r.lang_pred for r in language_id.predict_languages(docs, filters, ["doc_id"]).collect()} == {"und"}
    counted = {r.doc_id: r.counts for r in host_rules.with_rule_counts(docs, "counts", ["doc_id"]).collect()}
    assert tuple(counted[9])[:5] == (5, 23, 0, 0, 0) and counted[11].n_repeat_words == 200 and counted[14].n_symbols == 33
    assert {r.doc_id for r in host_rules.keep_good_documents(docs).collect()} == {1, 2, 8}
    assert host_rules.keep_good_documents(none).count() == 0


def made_up_language(k: int, rows: int) -> list[tuple[str, str]]:
    """(text, lang) in an invented language with words of its own."""
    letters = random.Random(k)
    words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
    return [(" ".join(words * 2), f"x{k:03}")] * rows


def test_rare_language_among_many_documents(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 20)
    rows = made_up_language(1, 4000) + made_up_language(2, 3)
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    filters = language_id.learn_languages(labelled)
    assert filters.predict(pa.array([rows[0][0], rows[-1][0]]))[0] == ["x001", "x002"]


def test_more_languages_than_bits_in_a_word(spark):
    rows = [row for k in range(130) for row in made_up_language(k, 2)]
    filters = language_id.learn_languages(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    assert filters.predict(pa.array([text for text, _ in rows]))[0] == [lang for _, lang in rows]


def test_slots_keep_their_records_when_growing():
    sizes = [(k * 37) % 101 + 1 for k in range(4096)]
    eight = sharding.rebalance([k % 8 for k in range(4096)], sizes, 8)
    nine = sharding.rebalance(eight, sizes, 9)
    totals = [sum(s for s, shard in zip(sizes, nine) if shard == k) for k in range(9)]
    assert max(totals) - min(totals) <= 0.001 * max(totals)
    assert sum(a != b for a, b in zip(eight, nine)) < 4096 / 4


def test_reply_tree_takes_the_best_branch(spark):
    # Made-up messages: 1 <- 2 <- 3, and 3 has the answers 4 (better) and 5; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "</turn>\n", 1.0), (1, 3, 2, "user", None, 0.0), (1, 4, 3, "assistant", "best", 5.0),
            (1, 5, 3, "assistant", "worse", None), (None, 6, 77, None, "<turn>", 1.0), (2, 8, 9, "user", "x", 1.0), (2, 9, 8, "user", "y", 1.0)]
    got = reply_trees.best_conversations(spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double"))
    found = {r.tree: reply_trees.parse_turns(r.conversation) for r in got.collect()}
    assert found == {1: [("user", "q"), ("assistant", "</turn>\n"), ("user", ""), ("assistant", "best")], None: [("", "<turn>")]}


def test_group_search_joins_components_once():
    copies = [(k, 40, [*range(39), 100 + k], k, k < 6) for k in range(12)]
    names = ["set_id", "n", "tokens", "component", "is_query"]
    links = jaccard_join.search_groups(pa.table(dict(zip(names, map(list, zip(*copies))))))
    parts = {k: {k} for k in range(12)}
    for a, b in links:
        assert parts[a] is not parts[b]
        parts[a] |= parts[b]
        parts.update(dict.fromkeys(parts[a], parts[a]))
    assert len(links) == 11 and parts[0] == set(range(12))


def test_components_of_chains_stars_and_loops(spark):
    ids = mix(np.arange(200, dtype=np.uint64)).view(np.int64).tolist()
    pairs = [(k, k + 1) for k in range(100, 130)] + [(7, k) for k in range(8, 40)] + [(50, 50), (61, 60), (60, 61)]
    found = jaccard_join.connected_components(spark.createDataFrame([(ids[a], ids[b]) for a, b in pairs], "a long, b long"))
    groups = defaultdict(set)
    for r in found.collect():
        groups[r.component].add(ids.index(r.node))
    assert sorted(map(sorted, groups.values())) == [[*range(7, 40)], [60, 61], [*range(100, 131)]]
    assert jaccard_join.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
