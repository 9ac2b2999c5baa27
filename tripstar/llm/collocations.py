"""Phrases that belong together, from a weighted de Bruijn graph of a corpus's words.

Nodes are phrases, and an edge joins two that overlap in all but one word. Only
the longest phrase that starts at each word is counted, as an edge's weight. A
shorter phrase then occurs as often as the edges that leave its node, plus the
times that a piece of text ends with it. A node whose whole weight passes through one edge is part of
an unary path: its phrase never stands without the longer one and is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_workspace
from . import word_hashes as wh

MOST_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
# Phrases of each length are first counted in so many (2 to this power) buckets, of
# which one bit each, 16 MB in all, travels to the tasks at any size of the corpus.
BUCKET_BITS = 27
BUCKETS = "bucket int, n long"
# Text that a task looks at in one go.
BATCH_BYTES = 16 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(b".,;:!?\n\v\f\r")] = 10  # these end a piece of text
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(b" \t\n")] = False
_EMPTY, _LINE_END, _SPACE = (pa.scalar(c, pa.large_string()) for c in ("", "\n", " "))


class Words:
    """The words of several texts of one language, in order."""

    def __init__(self, texts: pa.Array, language: str):
        ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), _EMPTY, _LINE_END)
        data = _FOLDED[wh.text_bytes(ended)[0]]
        is_word = _IS_WORD[data]
        edges = np.flatnonzero(np.diff(is_word, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        piece = np.cumsum(data == 10)[starts]
        places = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[is_word])])
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.words = encoded.dictionary
        self.goes_on = np.append(piece[1:] == piece[:-1], False)[: len(starts)]  # the next word is of the same piece
        salt = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=8).digest(), np.uint64)
        self.hashes = wh.mix(wh.hash_words(self.words).hashes ^ salt)

    def buckets(self, at: np.ndarray, size: int) -> np.ndarray:
        """The bucket of each phrase of ``size`` words that starts at one of the places."""
        hashes = self.hashes[self.codes[at]]
        for k in range(1, size):
            hashes = wh.mix(hashes) + self.hashes[self.codes[at + k]]
        return (wh.mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    def numbered(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct phrase of ``size`` words that starts at the places, and their numbers."""
        number = self.codes[at]
        for k in range(1, size):  # phrases get numbers word by word, so equal numbers are equal phrases
            number = np.unique(number * len(self.words) + self.codes[at + k], return_inverse=True)[1]
        _, first, times = np.unique(number, return_index=True, return_counts=True)
        return at[first], times

    def counted(self, at: np.ndarray, size: int) -> pa.RecordBatch:
        """How often phrases of each bucket start at the places."""
        first, times = self.numbered(at, size)
        return pa.RecordBatch.from_arrays([pa.array(self.buckets(first, size), pa.int32()), pa.array(times, pa.int64())], names=["bucket", "n"])

    def runs(self, frequent: bytes, most: int) -> list[np.ndarray]:
        """Where frequent phrases of 1 to ``most`` words start."""
        bits = np.frombuffer(frequent, np.uint8)
        possible, found = np.ones(len(self.codes), bool), []
        for size in range(1, most + 1):
            at = np.flatnonzero(possible)
            buckets = self.buckets(at, size)
            kept = np.zeros(len(possible), bool)
            kept[at] = bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1 > 0
            found.append(kept)
            possible = kept & self.goes_on if size == 1 else overlapping(kept)
        return found


def overlapping(phrases: np.ndarray) -> np.ndarray:
    """Where a phrase starts and another at its second word."""
    return phrases & np.append(phrases[1:], False)[: len(phrases)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in wh.small_batches(batches, "text", BATCH_BYTES):
        languages = batch.column("lang")
        for language in languages.unique():
            yield language.as_py(), Words(batch.column("text").filter(pc.equal(languages, language)), language.as_py())


def _bits(counted: DataFrame, least: int) -> np.ndarray:
    """A bit for each bucket with a count of ``least`` or more."""
    place = F.col("bucket").cast("long") + 1
    blocks = (
        counted.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(place).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    found = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for block, bits in blocks:
        found[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _by_language(batches):
        yield words.counted(np.arange(len(words.codes)), 1)
        yield words.counted(np.flatnonzero(words.goes_on), 2)


def frequent_buckets(texts: DataFrame, least: int, most_words: int) -> bytes:
    """One bit for each bucket: whether its phrases occur ``least`` times together.

    A phrase that occurs so often has such bits for all that it consists of, so
    what lacks them can be left out without a loss. Longer phrases are only
    counted where both phrases of a word less are frequent.
    """
    bits = _bits(texts.mapInArrow(_count_short, BUCKETS), least)
    for size in range(3, most_words + 1):
        shorter = texts.sparkSession.sparkContext.broadcast(bits.tobytes())

        def run(batches: Iterator[pa.RecordBatch], size=size, shorter=shorter) -> Iterator[pa.RecordBatch]:
            for _, words in _by_language(batches):
                yield words.counted(np.flatnonzero(overlapping(words.runs(shorter.value, size - 1)[-1])), size)

        bits |= _bits(texts.mapInArrow(run, BUCKETS), least)
    return bits.tobytes()


def longest_phrases(texts: DataFrame, frequent: bytes, most_words: int) -> DataFrame:
    """Rows (lang, phrase, n): the longest phrase that starts at each word, and how often.

    It ends with its piece of text, after ``most_words``, or where it
    would become rare. Rare words start none. A row with a null phrase counts all words.
    """
    bits = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            sizes = np.sum(words.runs(bits.value, most_words), axis=0)
            phrases, numbers = [pa.array([None], pa.large_string())], [[len(words.codes)]]
            for size in range(1, most_words + 1):
                at, times = words.numbered(np.flatnonzero(sizes == size), size)
                parts = [words.words.take(pa.array(words.codes[at + k])) for k in range(size)]
                phrases.append(pc.binary_join_element_wise(*parts, _SPACE))
                numbers.append(times)
            phrase = pa.concat_arrays(phrases).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(phrase), pa.string()), phrase, pa.array(np.concatenate(numbers), pa.int64())], names=["lang", "phrase", "n"])

    found = texts.mapInArrow(run, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _joined(first: int | F.Column, length: F.Column) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES, most_words: int = MOST_WORDS) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, by how far they exceed chance.

    Texts are split at punctuation and line ends, and A-Z are lower-cased. A
    phrase that occurs ``a`` >= ``least`` times is cut in two where the score
    floor(1000 * a * n / (l * r)) is lowest; l and r count the two parts, n all
    words of the language. Phrases that only ever occur within one longer phrase
    are dropped. Returns lang, rank, phrase, a, l, r, n, score; ties in
    score go to the larger a, then to the phrase's bytes. A null language is
    ``und``; null or empty texts have no words, and repeated rows count again.
    """
    folder = new_workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    longest_phrases(texts, frequent_buckets(texts, least, most_words), most_words).write.parquet(f"{folder}/longest")
    longest = docs.sparkSession.read.parquet(f"{folder}/longest")

    # Each longest phrase passes through the nodes of all phrases that it begins with.
    words = F.split("phrase", " ")
    through = longest.where("phrase IS NOT NULL").select("lang", "n", words.alias("words"))
    through = through.select("lang", "n", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("size"))
    nodes = through.select("lang", "n", "size", _joined(1, F.col("size")).alias("phrase")).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    nodes.where(F.col("n") >= least).write.parquet(f"{folder}/nodes")
    nodes = docs.sparkSession.read.parquet(f"{folder}/nodes")

    split = nodes.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    ends = F.explode(F.array(_joined(1, F.col("size") - 1), _joined(2, F.col("size") - 1)))
    heaviest = split.where("size > 2").select("lang", "a", ends.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("edge"))
    kept = split.join(heaviest, ["lang", "phrase"], "left").where("edge IS NULL OR edge < a")

    cuts = kept.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(1, F.col("cut")).alias("left"), _joined(F.col("cut") + 1, F.col("size")).alias("right"))
    count = nodes.select("lang", "phrase", "n")
    parts = cuts.join(count.toDF("lang", "left", "l"), ["lang", "left"]).join(count.toDF("lang", "right", "r"), ["lang", "right"])
    totals = longest.where("phrase IS NULL").select("lang", F.col("n"))

    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(18,0)")

    score = F.expr("CAST(1000 AS DECIMAL(4,0)) * exact_a * exact_n div (exact_l * exact_r)")
    scored = parts.join(totals, "lang").withColumns({f"exact_{c}": exact(c) for c in "alrn"}).withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the top of each of several parts of a language, then the top of those.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    firsts = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
