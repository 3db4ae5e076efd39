"""Near-duplicate documents: an N-gram Jaccard join over a MinHash LSH forest.

Each text's set of word shingles gets a MinHash signature.  The forest has `TREES` prefix tries of
signatures; texts under one node are candidates.  Matching starts with whole signatures and takes
shorter and shorter prefixes, until a pair at the least similarity is found with the target
probability.  Candidates that hang together are then compared exactly, on their full sets.

Texts with the same words are one content, compared once.  Large groups are compared block by
block, so a group is never in one task, and only counts and class members leave a block, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import hot_join, stored, without_keys
from fitledger.llm.words import Words, chunks, mix, utf8
from fitledger.operators.graph import connected_components

TREES = 16
DEPTH = 8
RECALL = 0.995
#: Contents of a group that meet in one task.
BLOCK = 400

_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (2, TREES * DEPTH), np.uint32) | np.uint32(1)


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix at which the forest finds a pair of this similarity with probability `recall`."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def signatures(shingles: np.ndarray, offsets: np.ndarray, prefix: int) -> np.ndarray:
    """The node of each text in each tree, at depth `prefix`."""
    wanted = (np.arange(TREES)[:, None] * DEPTH + np.arange(prefix)).ravel()
    factor, shift = _SEEDS[0, wanted], _SEEDS[1, wanted]
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(offsets) - 1, len(wanted)), 0xFFFFFFFF, np.uint32)
    for row in np.flatnonzero(np.diff(offsets)):
        for a in range(offsets[row], offsets[row + 1], 4096):
            part = small[a:min(a + 4096, offsets[row + 1]), None]
            np.minimum(least[row], (part * factor + shift).min(0), out=least[row])
    nodes = np.zeros((len(least), TREES), np.uint64)
    for i in range(prefix):
        nodes = mix(nodes + least.reshape(len(least), TREES, prefix)[:, :, i])
    return nodes


def _contents(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's sequence of words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    out = []
    for seed in (1, 2):
        values = mix(words.hashes + mix((place * 2 + seed).astype(np.uint64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[words.offsets]
        out.append((sums[1:] - sums[:-1]).view(np.int64))
    return out[0], out[1]


def compare(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """Whether the Jaccard similarity reaches `similarity`, for all pairs of two lists of sets (or of one)."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    found, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # others are in no intersection
    number = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)[shared[column]]
    column = number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    split = len(left) if right is not None else 0
    both = np.zeros((len(left), len(sets) - split), np.float32)
    width = 4096
    for a in range(0, int(shared.sum()), width):
        b, e = np.searchsorted(column, [a, a + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[b:e], column[b:e] - a] = 1
        both += has[:len(left)] @ has[split:].T
    either = sizes[:len(left), None] + sizes[None, split:] - both
    return both >= similarity * either - 1e-6


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's component in a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(root)).min(1)
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def find_similar(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, row, class_id, n_links, n_copies, kept.

    A class holds all documents that are connected by pairs whose Jaccard similarity on runs of
    `shingle` words is at least `similarity`; it is named by its smallest doc_id.  `n_links` counts
    the other contents that a document is linked to, `n_copies` the rows with its own words.  One
    row of each class is kept.  A text of fewer words is one shingle.  Null and empty texts have
    none: each row is a class of its own.  `row` numbers the rows of the result.
    """
    prefix = prefix_length(similarity)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(utf8(batch.column(1))[1]):
                words = Words(batch.column(1)[a:b])
                nodes = signatures(*words.shingles(shingle), prefix)
                one, two = _contents(words)
                nodes = pa.FixedSizeListArray.from_arrays(pa.array(nodes.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(one), pa.array(two), pa.array(np.diff(words.offsets)), nodes],
                                                 ["doc_id", "h1", "h2", "n_words", "nodes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(sign, f"doc_id {kind}, h1 long, h2 long, n_words long, nodes array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "signatures")
    worded = signed.where("n_words > 0")
    contents = stored(worded.groupBy("h1", "h2").agg(F.min("row").alias("content"), F.count(F.lit(1)).alias("n_copies"),
                                                      F.min("doc_id").alias("first_id"), F.any_value("nodes").alias("nodes")), "contents")
    groups = _candidates(contents)
    classes = _classes(rows, contents, groups, similarity, shingle)
    known = contents.select("h1", "h2", "content", "n_copies", "first_id").join(classes, "content", "left")
    known = known.withColumn("root", F.coalesce("root", "content"))
    names = known.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min("content").alias("stays"))
    known = hot_join(known, names, ["root"], "content").select("h1", "h2", "class_id", "stays", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    out = hot_join(worded.select("doc_id", "h1", "h2", "row"), known, ["h1", "h2"], "row")
    alone = signed.where("n_words = 0").select("doc_id", "row", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                                               F.lit(1).cast("long").alias("n_copies"), F.lit(True).alias("kept"))
    return out.select("doc_id", "row", "class_id", F.col("n_links").cast("long").alias("n_links"), "n_copies",
                      (F.col("row") == F.col("stays")).alias("kept")).unionByName(alone)


def _candidates(contents: DataFrame) -> DataFrame:
    """content, group, size: contents that hang together by nodes they share."""
    nodes = contents.select("content", F.posexplode("nodes").alias("tree", "node"))
    shared = nodes.groupBy("tree", "node").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    edges = hot_join(nodes, shared, ["tree", "node"], "content", "inner").where("content != first").select("content", "first").distinct()
    groups = connected_components(stored(edges, "candidates"), "content", "first").select(
        F.col("vertex").alias("content"), F.col("component").alias("group"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    return stored(hot_join(groups, sizes, ["group"], "content"), "groups")


def _classes(rows: DataFrame, contents: DataFrame, groups: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """content, root, n_links for each candidate, by exact comparison within its group."""
    chosen = contents.join(groups, "content").select("h1", "h2", "content", "group", "size", "first_id")
    # Null is an id too: a text may have no other.
    texts = rows.join(chosen.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(utf8(batch.column(1))[1]):
                words = Words(batch.column(1)[a:b])
                found, offsets = words.shingles(shingle)
                one, two = _contents(words)
                data = [np.unique(found[x:y]).tobytes() for x, y in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(data, pa.binary())], ["h1", "h2", "shingles"])

    # One row of each content: the others have the same hashes.
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("content"), blocks)
    full = texts.mapInArrow(sets, "h1 long, h2 long, shingles binary").join(chosen.drop("first_id"), ["h1", "h2"])
    full = full.groupBy("content").agg(F.any_value("group").alias("group"), F.any_value("size").alias("size"), F.any_value("shingles").alias("shingles"))
    full = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = full.select("group", "content", "shingles", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("content")
        ids, of = table["content"].to_numpy(), table["block"].to_numpy()
        members = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        if a == b:
            linked = compare(members, None, similarity)
        else:
            linked = np.zeros((len(ids), len(ids)), bool)
            left, right = np.flatnonzero(of == a), np.flatnonzero(of == b)
            if len(left) and len(right):
                linked[np.ix_(left, right)] = compare([members[i] for i in left], [members[i] for i in right], similarity)
            linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table({"content": ids, "root": ids[_roots(linked)], "n_links": linked.sum(1)})

    found = stored(pairs.groupBy("group", "a", "b").applyInArrow(link, "content long, root long, n_links long"), "links")
    links = found.groupBy("content").agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    # A group of one block is done; the parts of larger ones are joined by their common members.
    split = groups.where(F.col("size") > BLOCK).select("content")
    edges = stored(found.where("content != root").join(split, "content", "left_semi"), "links-of-large-groups")
    if edges.isEmpty():
        return links.select("content", "root", "n_links")
    roots = connected_components(edges, "content", "root").select(
        F.col("vertex").alias("content"), F.col("component").alias("joined"))
    return links.join(roots, "content", "left").select("content", F.coalesce("joined", "root").alias("root"), "n_links")


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each class of near-duplicates.

    A document is known by its id and text together, so rows whose id is null or shared are judged
    each by their own text.  Rows that repeat both are one document and stay or go together.
    """
    row = F.xxhash64(doc_id, text)
    found = find_similar(docs.select(row.alias("doc_id"), F.col(text).alias("text")), **options)
    gone = found.groupBy("doc_id").agg(F.bool_or("kept").alias("stays")).where("not stays").select("doc_id")
    return without_keys(docs, row, gone)
