"""Byte-level BPE encoding and decoding of whole documents with a given rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import word_hashes as wh

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Splits text into the pieces that are encoded on their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts are encoded part by part, so that memory follows the part.
PART_CHARS = 100_000
# No piece of the split pattern has white space after other characters.
_SAFE = re.compile(r"\S(?=[ \n])")
# Runs of white space that are too long for the split pattern, which backtracks in them.
_LONG_GAP = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{10000,}")


def rank_file(folder: str | None = None) -> str:
    """The default rank file in a tokenizer folder (else the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: a few hundred kilobytes that travel with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer for a rank file's bytes; built once in each Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "byte-pairs",
        pat_str=pattern,
        mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs},
        special_tokens={},
    )


def safe_parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """Cut a text, about every ``most`` characters, only where every encoding has a boundary."""
    at = 0
    while len(text) - at > most:
        found = _SAFE.search(text, at + most - 1)
        if not found:
            break
        yield text[at : found.end()]
        at = found.end()
    yield text[at:]


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of a text of any length, as the whole split pattern gives them."""
    ids, at = [], 0
    for gap in _LONG_GAP.finditer(text):
        ids += (encoding(ranks).encode_ordinary(p) for p in safe_parts(text[at : gap.start()]))
        # The last blank before a word is not part of the gap's piece.
        at = gap.end() - (gap.end() < len(text))
        ids.append(encoding(ranks, r"\s+").encode_ordinary(text[gap.start() : at]))
    ids += (encoding(ranks).encode_ordinary(p) for p in safe_parts(text[at:]))
    return np.concatenate([np.array(x, np.int32) for x in ids])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [k for k in batch.schema.names if k != name]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), values], names=[*kept, name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema.fields if f.name != name), T.StructField(name, kind)])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int): the whole ``text`` without special tokens.

    A null or empty text has an empty array. A column that is already called
    ``token_ids`` is replaced; all other columns are returned as they are.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.small_batches(batches, "text", 2 << 20):
            ids = [encode_text(text or "", ranks) for text in batch.column("text").to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield _with_column(batch, "token_ids", lists)

    return docs.mapInArrow(run, _schema(docs, "token_ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary): the raw bytes of ``token_ids``; null ids have no bytes.

    Bytes, not text, since a sequence that was cut may end within a character.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                few = batch.slice(at, 500)
                lists = few.column("token_ids")
                decoded = [encoder.decode_bytes(ids.values.to_pylist() if ids.is_valid else []) for ids in lists]
                yield _with_column(few, "decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, _schema(encoded, "decoded", T.BinaryType()))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of what they decode to."""
    both = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file())
