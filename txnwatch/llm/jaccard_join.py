"""Exact similarity join of documents on their word n-grams, with a token-group matrix.

Similar documents are put into small groups.  A matrix of n-grams and groups tells which groups a document may have a
partner in; there, its overlap with the union of the group's n-grams bounds its overlap with any member, and only
groups that pass are opened and compared member by member.

Three facts keep the work small without losing a link between texts ``a`` and ``b``, when links need a share ``t`` of the joint n-grams:

* ``a`` shares at least ``t * |a|`` of its n-grams, so a document with more unshared ones links with nothing;
* in any fixed order of all n-grams, the first ``|a| - t * |a| + 1`` of ``a`` hold one that ``b`` has among its own first ones;
* texts that are already known to be connected need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.frames import free_name, read, stage_and_free
from txnwatch.llm.words import SPACED_FOLDED, blocks, mix, ngrams, short_texts, words_of

NGRAM_WORDS = 5
SIMILAR_PERCENT = 75
#: Members of a group, and documents that search a group in one task.
GROUP_SIZE, QUERIES_AT_ONCE = 128, 512
#: Text hashes, 16 bytes each, that are sent to all tasks at most.
MOST_BROADCAST = 4_000_000
_SET = "set_id long, n long, tokens array<long>"


def least_overlap(n: Column | np.ndarray, percent: int = SIMILAR_PERCENT):
    """N-grams that a set of size ``n`` shares at least with any set it links with."""
    return F.ceil(n * percent / 100) if isinstance(n, Column) else -(-n * percent // 100)


def shingle_sets(texts: pa.Array, words: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct n-grams of the texts as hashes, ordered by text and hash; where each text's begin; an id for each set.

    A text with fewer words is one n-gram.  Equal sets have equal ids.
    """
    found = words_of(texts, SPACED_FOLDED)
    at, hashes = ngrams(found, words)
    short, short_hashes = short_texts(found, words)
    text, hashes = np.concatenate([found.text[at], found.text[short]]), np.concatenate([hashes, short_hashes])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[new], hashes[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64)])
    return hashes.view(np.int64), first, mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _pack(ids: pa.Array, sizes: np.ndarray, tokens: np.ndarray, kept: np.ndarray) -> list[pa.Array]:
    offsets = pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32())
    return [ids, pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(tokens))]


def _fingerprints(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, text_hash, set_id, n, tokens) per row; tokens are the lowest n-gram hashes, a few more than a link can do without."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            tokens, first, ids = shingle_sets(part.column("text"))
            n = np.diff(first)
            kept = np.minimum(n, n - least_overlap(n, percent) + 1 + n // 16)
            chosen = np.arange(len(tokens)) - np.repeat(first[:-1], n) < np.repeat(kept, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), *_pack(pa.array(ids), n, tokens[chosen], kept)], ["doc_id", "text_hash", "set_id", "n", "tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measure, f"doc_id long, text_hash long, {_SET}")


def _maybe_linked(prints: DataFrame, percent: int) -> DataFrame:
    """Text hashes, one per distinct set, of those whose lowest n-grams are shared often enough for a link."""
    tokens = prints.where("n > 0").select("set_id", F.explode("tokens").alias("token"))
    owners = tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    unshared = owners.where("set_id = other").groupBy("set_id").agg(F.count(F.lit(1)).alias("unshared"))
    sets = prints.where("n > 0").groupBy("set_id").agg(F.min("text_hash").alias("text_hash"), F.min("n").alias("n"))
    return sets.join(unshared, "set_id", "left").where(
        F.coalesce("unshared", F.lit(0)) <= F.col("n") - least_overlap(F.col("n"), percent)
    ).select("text_hash")


def _whole_sets(texts: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            tokens, first, ids = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(_pack(pa.array(ids), np.diff(first), tokens, np.diff(first)), ["set_id", "n", "tokens"])

    return texts.select("text").mapInArrow(measure, _SET)


def _shared_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with only the n-grams that another set has too, rarest first; without sets that have too few of them."""
    tokens = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ordered = tokens.join(common, "token").groupBy("set_id").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ordered"))
    return ordered.where(F.size("ordered") >= least_overlap(F.col("n"), percent)).select("set_id", "n", F.col("ordered.token").alias("tokens"))


def search_groups(rows: pa.Table, percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links between components, by the queries and members of one group; ``rows`` has n, tokens, component, is_query.

    A link joins two components, which then count as one: there are never more links than components here.
    """
    is_query = rows.column("is_query").to_numpy()
    sizes, components = (rows.column(c).to_numpy() for c in ("n", "component"))
    parts = components.copy()
    tokens = [t.values.to_numpy() for t in rows.column("tokens").combine_chunks()] if len(rows) else []
    members = np.flatnonzero(~is_query)
    if not len(members):
        return []
    owner = np.repeat(np.arange(len(members)), [len(tokens[m]) for m in members])
    values = np.concatenate([tokens[m] for m in members])
    order = np.argsort(values, kind="stable")
    union, starts = np.unique(values[order], return_index=True)
    owner, starts = owner[order], np.append(starts, len(values))
    links = []
    for q in np.flatnonzero(is_query):
        at = np.minimum(np.searchsorted(union, tokens[q]), len(union) - 1)
        at = at[union[at] == tokens[q]]
        if len(at) < least_overlap(sizes[q], percent):  # no member can share more than the union does
            continue
        counts = starts[at + 1] - starts[at]
        places = np.repeat(starts[at] - np.concatenate([[0], np.cumsum(counts)])[:-1], counts) + np.arange(counts.sum())
        overlap = np.bincount(owner[places], minlength=len(members))
        linked = 100 * overlap >= percent * (sizes[q] + sizes[members] - overlap)
        for m in members[linked]:
            if parts[m] != parts[q]:
                links.append((int(components[q]), int(components[m])))
                parts[parts == parts[m]] = parts[q]
    return links


def _open_groups(sets: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that ``queries`` (set_id, group_id, chunk) find in the groups of ``sets`` (.., component, group_id, chunk)."""
    counts = queries.groupBy("group_id", "chunk").agg(F.count(F.lit(1)).alias("n_queries"))
    portions = counts.select("group_id", "chunk", F.ceil(F.col("n_queries") / QUERIES_AT_ONCE).alias("portions"))
    asking = queries.join(portions, ["group_id", "chunk"]).withColumn("portion", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("portions")))
    asking = asking.select("set_id", "group_id", "chunk", "portion").join(sets.select("set_id", "n", "tokens", "component"), "set_id")
    asked = sets.join(portions, ["group_id", "chunk"]).withColumn("portion", F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)))
    columns = ["group_id", "chunk", "portion", "set_id", "n", "tokens", "component"]
    rows = asked.select(*columns, F.lit(False).alias("is_query")).unionAll(asking.select(*columns, F.lit(True).alias("is_query")))

    def search(group: pa.Table) -> pa.Table:
        links = search_groups(group, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("group_id", "chunk", "portion").applyInArrow(search, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); equal components are connected.

    Every round merges each node into its smallest neighbour and goes on with the links between merged nodes only.  Nodes are hashes, so
    their order is random and each round removes a good share of them, in long chains too: all rounds together cost a few times the first.
    """
    links = stage_and_free(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merges = []
    while links.take(1):
        both = links.unionAll(links.select("b", "a"))
        merges.append(stage_and_free(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "merges"))
        for end in ("b", "a"):
            into = merges[-1].select(F.col("node").alias(end), F.col("component").alias("into"))
            links = links.join(into, end).drop(end).withColumnRenamed("into", end)
        links = stage_and_free(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    components = merges.pop() if merges else links.toDF("node", "component")
    while merges:
        components = stage_and_free(_follow(merges.pop(), components), "labels")
    return components


def _follow(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """``labels`` with each component replaced by the one that ``merged`` (node, component) puts it in, if any."""
    into = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return labels.join(into, "component", "left").withColumn("component", F.coalesce("into", "component")).select(*labels.columns)


def _ask_other_groups(members: DataFrame, postings: DataFrame, labels: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """``labels`` (set_id, component) of all members after joining components that turn out to be linked.

    The matrix of n-grams and groups gives the groups with a member in another component; the smaller component asks,
    all of these groups or only the one with the largest component.
    """
    labelled = stage_and_free(members.join(labels, "set_id"), "groups")
    weights = labelled.groupBy("component").agg(F.struct(F.count(F.lit(1)).alias("size"), F.col("component").alias("id")).alias("weight"))
    weighed = labelled.select("set_id", "component", "group_id", "chunk").join(weights, "component")
    matrix = postings.select("token", "set_id").join(weighed, "set_id").groupBy("token", "group_id", "chunk").agg(
        F.min("weight").alias("lightest"), F.max("weight").alias("heaviest")
    )
    matrix = stage_and_free(matrix, "matrix")
    own = ["own_group", "own_chunk"]
    pairs = matrix.select("token", "lightest", F.col("group_id").alias(own[0]), F.col("chunk").alias(own[1])).join(matrix.drop("lightest"), "token")
    pairs = pairs.where("lightest < heaviest").groupBy(*own, "group_id", "chunk").agg(F.max("heaviest").alias("heaviest"))
    asking = weighed.select("set_id", "weight", F.col("group_id").alias(own[0]), F.col("chunk").alias(own[1])).join(pairs, own).where("weight < heaviest")
    if best_only:
        asking = asking.groupBy("set_id").agg(F.max(F.struct("heaviest", "group_id", "chunk")).alias("best")).select("set_id", "best.*")
    asking = stage_and_free(asking.select("set_id", "group_id", "chunk"), "queries")
    return _follow(labelled.select("set_id", "component"), connected_components(_open_groups(labelled, asking, percent)))


def link_sets(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(set_id, component) of all sets that may be linked among ``sets`` (set_id, n, tokens rarest first)."""
    first = F.slice("tokens", F.lit(1), (F.size("tokens") - least_overlap(F.col("n"), percent) + 1).cast("int"))
    postings = stage_and_free(sets.select("set_id", F.explode(first).alias("token")), "postings")
    # Many n-grams of a passage are in exactly the same sets; one of them stands for all.
    owners = F.struct(F.max("set_id"), F.count(F.lit(1)), F.bit_xor(F.xxhash64("set_id")))
    lists = postings.groupBy("token").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"), owners.alias("owners")).where("leader < last")
    leaders = lists.groupBy("leader", "owners").agg(F.min("token").alias("token")).drop("owners")
    postings = stage_and_free(postings.join(leaders, "token"), "postings")
    grouped = postings.groupBy("set_id").agg(F.min("leader").alias("group_id"))
    chunks = grouped.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("chunks"))
    grouped = grouped.join(chunks, "group_id").withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks"))).drop("chunks")
    members = stage_and_free(sets.join(grouped, "set_id"), "groups")

    # The leader of each group is compared with all of it, which connects most copies of one text at linear cost.
    leading = members.select(F.col("group_id").alias("set_id"), "group_id", "chunk").distinct()
    links = _open_groups(members.withColumn("component", F.col("set_id")), leading, percent)
    labels = _follow(members.select("set_id", F.col("set_id").alias("component")), connected_components(links))
    # Then every document asks the most promising group only, so that few are left apart when all groups are asked.
    labels = _ask_other_groups(members, postings, labels, percent, best_only=True)
    return _ask_other_groups(members, postings, labels, percent, best_only=False)


def similar_documents(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id it is linked with.

    Texts link when they share ``percent`` of their joint distinct word 5-grams.  A text without words links with nothing; rows with equal
    sets of n-grams always belong together.  A null doc_id counts as larger than any other.
    """
    prints = stage_and_free(_fingerprints(docs, percent), "fingerprints")
    texts = docs.select("text").where(F.length("text") > 0).withColumn("text_hash", F.xxhash64("text"))
    wanted = stage_and_free(_maybe_linked(prints, percent), "maybe-linked")
    if wanted.count() <= MOST_BROADCAST:  # else Spark shuffles the texts
        wanted = F.broadcast(wanted)
    sets = _whole_sets(texts.join(wanted, "text_hash", "left_semi")).dropDuplicates(["set_id"])
    labels = link_sets(stage_and_free(_shared_tokens(stage_and_free(sets, "sets"), percent), "shared-sets"), percent)
    lowest = prints.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
    lowest = stage_and_free(lowest.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "components")
    whole = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_set = lowest.join(whole, "component").select("set_id", "component_id")
    alone = prints.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return prints.where("n > 0").join(by_set, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionAll(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller doc_id; of repeated doc_ids, all rows share a fate."""
    extra = free_name(docs, "linked_id")
    gone = similar_documents(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(extra)).distinct()
    return docs.join(gone, docs["doc_id"] == gone[extra], "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or by way of others."""
    return similar_documents(read(spark, folder, "documents"))
