"""Packing tokenized documents into training sequences with next to no padding.

Documents are cut where a sequence is full. What is left of them is dealt over
windows by Karmarkar-Karp differencing, and gaps are filled with the documents
that come next, so that whole batches of sequences end up exactly full.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from . import word_hashes as wh

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Sequences dealt at a time: a task holds the tokens of about so many.
GROUP_WINDOWS = 128
# Pieces of text whose ids a worker remembers before it starts afresh.
KNOWN_PIECES = 500_000
# How the vocabulary file splits text before it looks for tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

COLUMNS = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """Ids start to start + length of a document; ``ids`` has all of them, four bytes each."""

    doc_id: object
    ids: bytes
    start: int
    length: int


class WordTokens:
    """Token ids of texts under the vocabulary, as little-endian unsigned 32-bit integers.

    Its tokens never reach over white space, and among printable ASCII
    characters and Latin-1 letters never over the pieces below. So each distinct
    piece is encoded only once, and a text has the ids of its pieces, one after
    the other. Words with any other character go whole through the
    vocabulary's own normalisation.
    """

    LATIN = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"
    PLAIN = re.compile(rb"(?:[!-~]|%b)+" % LATIN)
    PIECES = re.compile(
        rb"[!-~]*+(?:%b[!-~]*+)*+[^!-~\s]\S*+|'(?i:s|t|re|ve|m|ll|d)|[A-Za-z]*+(?:%b[A-Za-z]*+)++|[A-Za-z]++|[0-9]|[!-/:-@[-`{-~]+" % (LATIN, LATIN)
    )
    # The characters that stand for those bytes of such letters which are no printable Latin-1 characters.
    BYTE_CHARACTERS = {0x9F: 321, 0xA0: 322, 0xAD: 323}

    def __init__(self, vocabulary: str):
        if json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != SPLIT_PATTERN:
            raise ValueError("the vocabulary splits text in another way")
        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self.plain = Tokenizer(self.whole.model)
        self.known: dict[bytes, bytes] = {}

    def _spelled(self, piece: bytes) -> str:
        return piece.decode().lower().encode().decode("latin-1").translate(self.BYTE_CHARACTERS)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        split = [self.PIECES.findall(text or b"") for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        plain = [piece for piece in new if self.PLAIN.fullmatch(piece)]
        spelled = [piece.lower().decode() if piece.isascii() else self._spelled(piece) for piece in plain]
        encoded = self.plain.encode(spelled, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(plain)))
        self.known.update(zip(plain, (ids[a:b] for a, b in pairwise([0, *ends.tolist()]))))
        others = list(new.difference(plain))
        for word, found in zip(others, self.whole.encode_batch([word.decode() for word in others], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))


@functools.lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokenizer for a vocabulary file's contents; built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return WordTokens(vocabulary)


def differencing(lengths: list[int], count: int) -> list[list[int]]:
    """Deal items over ``count`` windows of near-equal sums; returns the items of each.

    Every item starts as a partition of its own with all other windows empty.
    The two partitions with the largest imbalance are merged, the fullest
    windows of one onto the emptiest of the other, until one is left.
    """
    heap = []
    for item, length in enumerate(lengths):
        sums, nodes = np.zeros(count, np.int64), np.full(count, -1)
        sums[0], nodes[0] = length, item
        heap.append((-length if count > 1 else 0, item, sums, nodes))
    heapq.heapify(heap)
    made, merges = len(lengths), []
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, order, others, joined = heapq.heappop(heap)
        sums, joined = sums + others[::-1], joined[::-1]
        both = np.flatnonzero((nodes >= 0) & (joined >= 0))
        merged = np.maximum(nodes, joined)
        merged[both] = np.arange(made, made + len(both))
        merges.append((made, nodes[both], joined[both]))
        made += len(both)
        fullest = np.argsort(-sums, kind="stable")
        sums, merged = sums[fullest], merged[fullest]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, merged))
    window = np.empty(made, np.int64)
    if heap:
        last = heap[0][3]
        window[last[last >= 0]] = np.flatnonzero(last >= 0)
    for first, left, right in reversed(merges):
        window[left] = window[right] = window[first : first + len(left)]
    dealt: list[list[int]] = [[] for _ in range(count)]
    for item in range(len(lengths)):
        dealt[window[item]].append(item)
    return dealt


def near_equal_windows(lengths: list[int], most: int) -> list[list[int]]:
    """Deal items of at most ``most`` over windows; their number rises while one holds more than that."""
    count = max(1, -(-sum(lengths) // most))
    while True:
        windows = differencing(lengths, count)
        if max(sum(lengths[i] for i in window) for window in windows) <= most:
            return windows
        count += max(1, count // 64)


def _take(pool: deque[Piece], most: int) -> Piece:
    """The first piece of the pool, or its first ``most`` ids, the rest staying there."""
    piece = pool.popleft()
    if piece.length > most:
        pool.appendleft(piece._replace(start=piece.start + most, length=piece.length - most))
        return piece._replace(length=most)
    return piece


def _fill(window: list[Piece], size: int, pool: deque[Piece]) -> list[Piece]:
    """Add pieces from the pool until the window is full or the pool empty."""
    room = size - sum(p.length for p in window)
    while room and pool:
        window.append(_take(pool, room))
        room -= window[-1].length
    return window


def full_windows(pool: deque[Piece], size: int, keep: int) -> Iterator[list[Piece]]:
    """Take full windows of pieces from the pool while it holds at least ``keep`` ids.

    Of the pool, one part in sixteen is held back to fill the gaps that
    differencing leaves; ``keep`` must be ``size`` or more.
    """
    total = sum(p.length for p in pool)
    while total >= keep:
        room = size * min(GROUP_WINDOWS, max(1, total * 15 // 16 // size))
        dealt = []
        while pool and pool[0].length <= room:
            dealt.append(pool.popleft())
            room -= dealt[-1].length
        windows = [[dealt[i] for i in window] for window in near_equal_windows([p.length for p in dealt], size)]
        windows.sort(key=lambda window: -sum(p.length for p in window))
        while windows:
            window = _fill(windows.pop(0), size, pool)
            while windows and sum(p.length for p in window) < size:
                pool.extend(windows.pop())
                _fill(window, size, pool)
            if sum(p.length for p in window) < size:
                pool.extend(window)
                break
            total -= size
            yield window


def pack(documents: Iterator[tuple[object, bytes]], size: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every id of every document once.

    All are full, except for at most one sequence of each smaller power of two
    at the end: lengths that need no padding either. ``size`` is one itself.
    """
    pool: deque[Piece] = deque()
    held = 0
    for doc_id, ids in documents:
        length = len(ids) // 4
        whole = length // size * size
        for start in range(0, whole, size):
            yield [Piece(doc_id, ids, start, size)]
        if length > whole:
            pool.append(Piece(doc_id, ids, whole, length - whole))
            held += length - whole
        if held >= 2 * GROUP_WINDOWS * size:
            yield from full_windows(pool, size, GROUP_WINDOWS * size)
            held = sum(p.length for p in pool)
    yield from full_windows(pool, size, size)
    rest = sum(p.length for p in pool)
    while rest:
        length = 1 << rest.bit_length() - 1
        yield _fill([], length, pool)
        rest -= length


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack the tokens of all documents into sequences of ``size`` ids, a power of two.

    Each document is encoded without special tokens and ends with
    ``END_OF_DOCUMENT``; a null or empty text has that id alone. Returns a row
    for each piece: doc_id, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (binary,
    little-endian unsigned 32-bit). Every task packs its own rows and numbers
    its sequences by its partition, so a task that runs again gives the same.
    Rows with a null or repeated doc_id are packed like others; no rows give none.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), *((name, pa.int64()) for name in numbers), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in wh.small_batches(batches, "text", 4 << 20):
                encoded = tokens.encode(batch.column("text").cast(pa.binary()).to_pylist())
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                    yield doc_id, ids + end

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        rows: list[tuple] = []
        first = TaskContext.get().partitionId() << 33
        for number, window in enumerate(pack(documents(), size), start=1):
            offset = 0
            for p in window:
                ids = p.ids[4 * p.start : 4 * (p.start + p.length)]
                rows.append((p.doc_id, p.start, p.length, len(p.ids) // 4, first + number - 1, offset, ids))
                offset += p.length
            if number % GROUP_WINDOWS == 0:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(run, COLUMNS.format(id_type.simpleString()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the ``documents`` table packed into sequences, with a checksum of their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
