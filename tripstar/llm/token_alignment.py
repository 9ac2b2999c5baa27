"""Which tokens of two tokenizers cover the same bytes of a text, and how often across a corpus.

A byte-level BPE (A) reads a space and the text; a SentencePiece BPE with byte
fallback (B) reads the text and adds that space itself. Both report spans,
which are exact except where several tokens share one character: there the
bytes that the tokens decode to give the places.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_workspace
from . import word_hashes as wh

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Parts of text whose alignment a worker remembers before it starts afresh.
KNOWN_PARTS = 400_000
# No token of either vocabulary holds a space after another character, so texts
# can be encoded part by part; each part begins with the space that is cut here.
PART_END = re.compile(r"(?<=\S) (?!\Z)")

ALIGNED = "doc_id {}, n_a long, n_b long, groups string, links array<struct<a:int,b:int,n:int>>"


def byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and all others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_lengths(starts: np.ndarray, ends: np.ndarray, decoded: np.ndarray) -> np.ndarray:
    """Bytes of each token, from the spans of all tokens (in bytes) and the lengths that they decode to.

    Tokens that share a character have overlapping or empty spans; only what
    they decode to tells where they end.
    """
    after, next_end = np.append(starts[1:], ends[-1:]), np.append(ends[1:], ends[-1:] + 1)
    alone = (starts < ends) & (ends <= after) & (after < next_end)
    return np.diff(np.where(alone, ends, np.cumsum(decoded)), prepend=0)


def _packed(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.stack([ids, lengths], axis=1).astype(np.int32)


class Aligner:
    """Both tokenizers, and the tokens of the parts of text seen so far."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        values = byte_characters()
        tokens = sorted(self.a.get_vocab(with_added_tokens=True).items(), key=lambda t: t[1])
        self.a_bytes = pa.array([bytes(values.get(c, 63) for c in token) for token, _ in tokens], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("pieces that go on after a space need whole texts")
        spelled = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.b_bytes = pa.array(spelled, pa.binary())
        ids = [str(i) for size in (len(self.a_bytes), len(pieces)) for i in range(size)]
        self.written = pa.array([i + end for i in ids for end in (",", "|", ";", "")], pa.large_string())
        # Per part the ids and lengths of its tokens under A and under B; None if they spell another text.
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, texts: list[str], parts: list[list[str]]) -> None:
        """Encode texts made of parts, and remember the tokens of each part."""
        for text, a, b, own in zip(texts, self.a.encode_batch([f" {t}" for t in texts], add_special_tokens=False), self.b.encode(texts, return_type="proto", num_threads=1), parts):
            whole = np.frombuffer(f" {text}".encode(), np.uint8)
            a_ids, b_ids = np.array(a.ids, np.int64), np.array([p.id for p in b.pieces], np.int64)
            a_tokens, b_tokens = self.a_bytes.take(pa.array(a_ids)), self.b_bytes.take(pa.array(b_ids))
            if not all(np.array_equal(wh.text_bytes(tokens)[0], whole) for tokens in (a_tokens, b_tokens)):
                if len(own) > 1:
                    self._learn(own, [[part] for part in own])
                else:
                    self.known[own[0]] = None
                continue
            places = np.append(np.flatnonzero((whole & 0xC0) != 0x80), len(whole))  # of characters
            spans = places[np.array(a.offsets, np.int64)]
            # B's spans do not count the space that it adds.
            b_ends = np.array([p.end for p in b.pieces], np.int64) + 1
            b_starts = np.array([p.begin for p in b.pieces], np.int64) + 1
            b_starts[0] = 0
            a_lengths = token_lengths(spans[:, 0], spans[:, 1], np.diff(wh.text_bytes(a_tokens)[1]))
            b_lengths = token_lengths(b_starts, b_ends, np.diff(wh.text_bytes(b_tokens)[1]))
            ends = np.cumsum([len(part.encode()) + 1 for part in own])
            cut = [np.searchsorted(np.cumsum(lengths), ends, "right").tolist() for lengths in (a_lengths, b_lengths)]
            packed = [_packed(a_ids, a_lengths).tobytes(), _packed(b_ids, b_lengths).tobytes()]
            a_from = b_from = 0
            for part, a_to, b_to in zip(own, *cut):
                self.known[part] = packed[0][8 * a_from : 8 * a_to], packed[1][8 * b_from : 8 * b_to]
                a_from, b_from = a_to, b_to

    def align_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Per text: its numbers of tokens under A and B, its groups, and its distinct links with their numbers."""
        split = [PART_END.split(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        # Parts with white space at an end would not stay apart in a common text.
        single = [part for part in new if part != part.strip() or not part]
        joint = list(new.difference(single))
        groups = [joint[k : k + 500] for k in range(0, len(joint), 500)] + [[part] for part in single]
        if groups:
            self._learn([" ".join(group) for group in groups], groups)
        found = [[self.known[part] for part in parts] for parts in split]
        sides = [[b"".join(t[side] for t in tokens) if None not in tokens else b"" for tokens in found] for side in (0, 1)]
        counts = [np.array([len(tokens) // 8 for tokens in side], np.int64) for side in sides]
        (a_ids, a_lengths), (b_ids, b_lengths) = (np.frombuffer(b"".join(side), np.int32).reshape(-1, 2).T.astype(np.int64) for side in sides)
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = self._links(a_ids, a_ends, b_ids, b_ends, counts[0])
        return *counts, self._groups(a_ids, a_ends, b_ids, b_ends, common, counts), links

    def _links(self, a_ids, a_ends, b_ids, b_ends, n_a: np.ndarray) -> pa.Array:
        """Two tokens overlap in exactly one of the stretches between all ends."""
        ends = np.union1d(a_ends, b_ends)
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        text = np.searchsorted(np.cumsum(n_a), i, "right")
        pairs = len(self.a_bytes) * len(self.b_bytes)
        keys, numbers = np.unique(text * pairs + a_ids[i] * len(self.b_bytes) + b_ids[j], return_counts=True)
        of, pair = np.divmod(keys, pairs)
        fields = [pa.array(values, pa.int32()) for values in (*np.divmod(pair, len(self.b_bytes)), numbers)]
        bounds = np.searchsorted(of, np.arange(len(n_a) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))

    def _groups(self, a_ids, a_ends, b_ids, b_ends, common: np.ndarray, counts: list[np.ndarray]) -> pa.Array:
        """Write all ids, group by group, each with the sign that follows it."""
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        codes = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_last, b_last = np.append(np.diff(a_group) > 0, True)[: len(a_ids)], np.append(np.diff(b_group) > 0, True)[: len(b_ids)]
        codes[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = 4 * a_ids + a_last
        codes[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = 4 * (b_ids + len(self.a_bytes)) + 2 * b_last
        bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        codes[bounds[1:][np.diff(bounds) > 0] - 1] += 1  # nothing follows the last id of a text
        data, places = wh.text_bytes(self.written.take(pa.array(codes)))
        return pa.Array.from_buffers(pa.large_string(), len(counts[0]), [None, pa.py_buffer(places[bounds]), pa.py_buffer(data)])


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner for two vocabulary files' contents; built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Aligner(vocabulary, model)


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Token groups of each text that cover the same bytes under both tokenizers.

    Returns doc_id, n_a, n_b, groups (ids as ``a1,a2|b1;a3|b2,b3``) and links:
    each distinct pair of ids whose tokens overlap, with how often. Texts that
    are null or empty, or that either tokenizer would change, have no tokens.
    Every row has a result, also with a null or repeated doc_id.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = json.dumps(json.load(file))
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(vocabulary, model)
        for batch in wh.small_batches(batches, "text", 2 << 20):
            n_a, n_b, groups, links = both.align_texts(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), groups.cast(pa.string()), links]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED.format(kind))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Rows (a, b, count, best): links between two ids in all texts; best if none of b's other partners has more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def alignment_summary(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Per text: its tokens, groups and links, and how usual those links are in all of ``docs``.

    n_best counts links to an id of A that is linked most often with the id of
    B; count_sum adds up the corpus-wide counts of all its links. A digest
    stands for the groups; texts without tokens have an empty one and zeros.
    """
    folder = new_workspace(docs.sparkSession, "alignment")
    aligned = align_documents(docs, vocabulary_path, model_path)
    has_tokens = F.col("n_a") > 0
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b",
        F.when(has_tokens, F.length("groups") - F.length(F.translate("groups", ";", "")) + 1).otherwise(0).cast("long").alias("n_groups"),
        F.when(has_tokens, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"), "links",
    ).write.parquet(f"{folder}/aligned")
    aligned = docs.sparkSession.read.parquet(f"{folder}/aligned")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    sums = (
        aligned.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
        .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    names = ["n_links", "n_best", "count_sum"]
    summed = aligned.drop("links").join(sums, "row", "left").fillna(0, names)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", *names, "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in the ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return alignment_summary(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL))
