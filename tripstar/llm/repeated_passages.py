"""Exact removal of passages that repeat across documents, by fixed-block anchors.

A passage counts if it has ``window`` words or more. Cut into blocks of half that
length, every document has at least one whole block inside any such passage. So
these non-overlapping blocks are the reference, and every run of as many words
anywhere in a document is looked up among them. Around the blocks that are
found, whole windows are compared, which extends each hit to the maximal repeat.

Documents are dealt into groups of about a thousand. A group sends each of its
distinct hashes once, packed by bucket, so neither a passage that a third of
all documents share nor a large group of copies fills one task.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import word_hashes as wh

WINDOW = 13
GROUP_DOCS = 1000


class Group:
    """The words of one group of documents, in order of doc_id."""

    def __init__(self, table: pa.Table, window: int):
        table = table.sort_by("doc_id").combine_chunks()
        self.doc_ids = table.column("doc_id")
        self.ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.texts = table.column("text")
        self.words = wh.hash_words(self.texts)
        self.window, self.block = window, (window + 1) // 2

    def documents_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, places, "right") - 1

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct codes of all runs of a block's length; where each run begins, and its code.

        The two lowest bits of a code tell whether the run is in several
        documents of the group, and whether it is a reference block of one.
        """
        hashes, at = wh.hash_windows(self.words, self.block)
        if not len(at):
            return np.empty(0, np.uint64), at, at
        owner = self.documents_of(at)
        codes, firsts, inverse = np.unique(hashes & ~np.uint64(3), return_index=True, return_inverse=True)
        several = np.bincount(inverse, owner != owner[firsts][inverse]) > 0
        whole = np.bincount(inverse, (at - self.words.bounds[owner]) % self.block == 0) > 0
        return codes | (several + 2 * whole.astype(np.int64)).astype(np.uint64), at, inverse

    def windows_around(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the windows that contain a run that begins at one of the hits."""
        hashes, at = wh.hash_windows(self.words, self.window)
        hit = np.zeros(len(self.words.hashes) + 1, np.int64)
        hit[hits + 1] = 1
        before = np.cumsum(hit)
        inside = before[at + self.window - self.block + 1] > before[at]
        return hashes[inside], at[inside]


def _packed(group: int, codes: np.ndarray, buckets: int, kind: type, more: np.ndarray | None = None) -> pa.Table:
    """Sorted codes cut into one row for each bucket that they fall into."""
    bucket = (codes >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    own = codes[order].astype(kind)
    full = np.flatnonzero(np.diff(cuts))
    table = {
        "bucket": pa.array(full, pa.int64()),
        "part": pa.array(np.full(len(full), group), pa.int64()),
        "codes": pa.array([own[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
    }
    if more is not None:
        table["first"] = pa.array([more[order][cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary())
    return pa.table(table)


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = wh.text_bytes(column)
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def find_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """Of one bucket: for each group, which of its runs match a reference block elsewhere."""
    codes, cuts = _unpacked(table.column("codes"), np.uint32)
    _, inverse = np.unique(codes >> np.uint32(2), return_inverse=True)
    shared = (np.bincount(inverse) > 1) | (np.bincount(inverse, codes & np.uint32(1)) > 0)
    found = (shared & (np.bincount(inverse, codes & np.uint32(2)) > 0))[inverse]
    bits = [np.packbits(found[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "found": pa.array(bits, pa.binary())})


def find_earlier(key: tuple, table: pa.Table) -> pa.Table:
    """Of one bucket: for each group, the windows that an earlier document of another group has."""
    codes, cuts = _unpacked(table.column("codes"), np.uint64)
    first, _ = _unpacked(table.column("first"), np.int64)
    order = np.lexsort((first, codes))
    heads = np.flatnonzero(np.append(True, codes[order][1:] != codes[order][:-1]))
    least = np.empty_like(first)
    least[order] = np.repeat(first[order][heads], np.diff(np.append(heads, len(order))))
    late = least < first
    lists = [codes[a:b][late[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"part": table.column("part"), "codes": pa.array(lists, pa.binary())})


def removed_words(group: Group, earlier: np.ndarray) -> np.ndarray:
    """Marks the words inside windows that an earlier document has, in this group or elsewhere."""
    hashes, at = wh.hash_windows(group.words, group.window)
    marks = np.zeros(len(group.words.hashes) + 1, np.int64)
    if len(at):
        owner = group.documents_of(at)
        _, firsts, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        ids = group.ids[owner]
        late = at[(ids > ids[firsts][inverse]) | np.isin(hashes, earlier)]
        marks[late] += 1
        np.subtract.at(marks, late + group.window, 1)
    return np.cumsum(marks)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept): what is left of each document.

    A word goes if a run of ``window`` words around it also stands in a
    document with a smaller doc_id; runs are judged on the texts as given.
    ``docs`` needs doc_id and text; other columns are ignored. Rows without a
    doc_id come last in order, and rows with the same doc_id don't affect each other.
    ``kept`` joins the other words by single spaces. Words are separated by
    ASCII white space; null and empty texts have none.
    """
    parts = docs.count() // group_docs + 1
    buckets = parts // 2 + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    by_part = dealt.groupBy("part")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        codes, _, _ = Group(table, window).probes()
        return _packed(key[0].as_py(), codes, buckets, np.uint32)

    def extend(key: tuple, table: pa.Table, anchors: pa.Table) -> pa.Table:
        group = Group(table, window)
        codes, at, inverse = group.probes()
        order = np.argsort((codes >> np.uint64(40)) % np.uint64(buckets), kind="stable")
        found = np.zeros(len(codes), bool)
        done = 0
        sizes = np.bincount(((codes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        for row in anchors.sort_by("bucket").to_pylist():
            size = sizes[row["bucket"]]
            found[order[done : done + size]] = np.unpackbits(np.frombuffer(row["found"], np.uint8), count=size)
            done += size
        hashes, places = group.windows_around(at[found[inverse]] if len(at) else at)
        codes, firsts = np.unique(hashes, return_index=True)
        return _packed(key[0].as_py(), codes, buckets, np.uint64, group.ids[group.documents_of(places[firsts])])

    def cut(key: tuple, table: pa.Table, windows: pa.Table) -> pa.Table:
        group = Group(table, window)
        gone = removed_words(group, _unpacked(windows.column("codes"), np.uint64)[0])
        bounds = group.words.bounds
        kept = [
            b" ".join(compress((text.as_py() or "").encode().split(), ~gone[a:b]))
            for text, a, b in zip(group.texts, bounds[:-1], bounds[1:], strict=True)
        ]
        total = np.concatenate([[0], np.cumsum(gone)])
        return pa.table(
            {"doc_id": group.doc_ids, "n_words": np.diff(bounds), "n_removed": np.diff(total[bounds]), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
        )

    packed = "bucket long, part long, codes binary"
    anchors = by_part.applyInArrow(probe, packed).groupBy("bucket").applyInArrow(find_anchors, "part long, bucket long, found binary")
    windows = by_part.cogroup(anchors.groupBy("part")).applyInArrow(extend, f"{packed}, first binary")
    earlier = windows.groupBy("bucket").applyInArrow(find_earlier, "part long, codes binary")
    return by_part.cogroup(earlier.groupBy("part")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the ``documents`` table, as counts and a digest of the kept words."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
