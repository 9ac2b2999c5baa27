"""Near-duplicate documents: MinHash with tensored tables, confirmed on full sets.

A document is the set of its distinct word shingles. Two small collections of
MinHash keys are computed per document; the key of table (i, j) pairs key i of
the first with key j of the second, so ``collection_keys`` squared tables cost
only twice ``collection_keys`` key computations. Documents that share a key in
any table are gathered into candidate clusters, and every link within a
cluster is then decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_workspace
from . import word_hashes as wh
from .components import connected_components
from .numbered_rows import number_rows

SHINGLE_WORDS = 5
# Documents link when 100 * |A & B| >= PERCENT * |A | B|.
PERCENT = 85
# Three MinHashes a key and nine keys a collection: two documents at the
# threshold miss each other in all 81 tables with a probability of 0.0004.
KEY_HASHES = 3
COLLECTION_KEYS = 9
# Table keys that one task makes.
KEYS_PER_TASK = 1_000_000
# Shingles compared in one task; larger clusters are compared block by block.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle."""
    words = wh.hash_words(texts, lower=True)
    hashes, at = wh.hash_windows(words, size)
    cuts = np.searchsorted(at, words.bounds)
    for k in range(len(words.bounds) - 1):
        first, last = words.bounds[k], words.bounds[k + 1]
        if 0 < last - first < size:
            own = np.uint64(last - first)
            for value in words.hashes[first:last]:
                own = wh.mix(np.array([own ^ value]))[0]
            yield np.array([own])
        else:
            yield np.unique(hashes[cuts[k] : cuts[k + 1]])


def fingerprints(docs: DataFrame, key_hashes: int, collection_keys: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and the keys of both collections."""
    half = key_hashes * collection_keys
    seeds = wh.mix(np.arange(1, 2 * half + 1, dtype=np.uint64))[:, None] | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.small_batches(batches, "text"):
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                again = wh.mix(shingles)
                digests.append(np.array([shingles.sum(), again.sum()], np.uint64).tobytes())
                if len(shingles):
                    least = np.full(2 * half, ~np.uint64(0))
                    for at in range(0, len(shingles), 4096):
                        part = (shingles[None, at : at + 4096] * seeds).min(axis=1)
                        np.minimum(least, part, out=least)
                    least = wh.mix(least).reshape(-1, key_hashes)
                    key = least[:, 0]
                    for column in range(1, key_hashes):
                        key = wh.mix(key * np.uint64(3) + least[:, column])
                    keys.append(key.tobytes())
                else:
                    keys.append(b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, keys binary"
    )


def table_keys(nodes: DataFrame, collection_keys: int) -> DataFrame:
    """Rows (key, node), one for each table: a pair of keys, one from either collection.

    As each node becomes many rows, the nodes are first dealt to enough tasks.
    """
    tasks = nodes.count() * collection_keys**2 // KEYS_PER_TASK + 1
    tables = np.arange(collection_keys**2, dtype=np.uint64).reshape(collection_keys, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = wh.text_bytes(batch.column("keys"))
            halves = data.tobytes()
            both = np.frombuffer(halves, np.uint64).reshape(-1, 2, collection_keys)
            keys = wh.mix(both[:, 0, :, None] * np.uint64(5) + wh.mix(both[:, 1, None, :] + tables))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.reshape(-1).view(np.int64)),
                    pa.array(np.repeat(batch.column("node").to_numpy(), collection_keys**2)),
                ],
                names=["key", "node"],
            )

    return nodes.select("node", "keys").repartition(tasks, "node").mapInArrow(run, "key long, node long")


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the index of the first set it is linked with, directly or in steps.

    Exact: two sets that are similar enough must share one of the rarest
    elements of either (its prefix), so only such pairs are counted. Pairs
    that are already connected are skipped, which a first comparison with a
    few typical sets makes the common case in groups of near copies.
    """
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    if len(sets) < 2:
        return root
    flat = np.concatenate(sets)
    _, codes, counts = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((rank[codes], owner))
    codes = rank[codes[order]]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(counts), bool)

    def connect(one: int, others: np.ndarray) -> None:
        """Compare one set with others and join those linked with it."""
        marked[codes[starts[one] : starts[one + 1]]] = True
        length = sizes[others]
        first = np.cumsum(length) - length
        places = np.arange(length.sum()) + np.repeat(starts[others] - first, length)
        shared = np.add.reduceat(marked[codes[places]].astype(np.int64), first)
        marked[codes[starts[one] : starts[one + 1]]] = False
        linked = others[100 * shared >= percent * (sizes[one] + length - shared)]
        if len(linked):
            joined = np.unique(np.append(root[linked], root[one]))
            root[np.isin(root, joined)] = joined[0]

    typical = np.add.reduceat(np.sort(counts)[codes], starts[:-1]) / sizes
    for one in np.argsort(-typical, kind="stable")[:3]:
        connect(int(one), np.flatnonzero(np.arange(len(sets)) != one))
    prefix = sizes - (percent * sizes + 99) // 100 + 1
    entries = np.arange(prefix.sum()) + np.repeat(starts[:-1] - (np.cumsum(prefix) - prefix), prefix)
    element, holder = codes[entries], np.repeat(np.arange(len(sets)), prefix)
    by_element = np.argsort(element, kind="stable")
    postings, held = element[by_element], holder[by_element]
    low, high = np.searchsorted(postings, element, "left"), np.searchsorted(postings, element, "right")
    cuts = np.concatenate([[0], np.cumsum(prefix)])
    for one in range(1, len(sets)):
        own = slice(cuts[one], cuts[one + 1])
        shared = [held[a:b] for a, b in zip(low[own], high[own], strict=True) if b - a > 1]
        if shared:
            others = np.unique(np.concatenate(shared))
            others = others[(others < one) & (root[others] != root[one])]
            if len(others):
                connect(one, others)
    return root


def cluster_links(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Rows (node, root) of confirmed links within each group of candidate documents."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = []
        for batch in wh.small_batches(table.take(pa.array(order)).to_batches(), "text"):
            sets += shingle_sets(batch.column("text"), shingle_words)
        ids = ids[order]
        return pa.table({"node": ids, "root": ids[link_sets(sets, percent)]})

    return members.groupBy("cluster", "one", "two").applyInArrow(run, "node long, root long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    key_hashes: int = KEY_HASHES,
    collection_keys: int = COLLECTION_KEYS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows
    that repeat a doc_id repeat its result; rows without one are kept and link
    nothing. ``component_id`` is the smallest doc_id reachable over links,
    the document itself included, and ``kept`` marks that document. Null,
    empty and blank texts have no shingles, link with nothing and are kept.
    Exact copies count once in all comparisons, however many there are.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    fingerprints(docs, key_hashes, collection_keys).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    classes = (
        prints.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size"))
        .where("node is not null")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # Most keys have a single node, so a sort by key takes less room than a table of all keys.
    leader = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    candidates = table_keys(classes, collection_keys).select("node", leader.alias("leader")).where("node <> leader")
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    sized = clusters.join(classes.select("node", "size"), "node")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.sum("size") / F.lit(block_shingles)).cast("int").alias("blocks")
    )
    # Every two blocks of a cluster meet in one group; most clusters are one block.
    placed = (
        clusters.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    links = cluster_links(texts.join(placed, "node"), shingle_words, percent)
    components = connected_components(links.where("node <> root"))

    of_class = classes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    return (
        prints.join(of_class, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT, collection_keys: int = COLLECTION_KEYS) -> DataFrame:
    """One document of each group of near copies, and every other document.

    Rows are told apart by numbers of their own, so a null or repeated doc_id
    never removes a text that has no copy, and of repeated rows one stays.
    """
    rows = number_rows(docs, f"{new_workspace(docs.sparkSession, 'documents')}/rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), percent=percent, collection_keys=collection_keys)
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
