"""Packing of documents into training sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from llm_texts import as_documents, made_texts
from tokenizers import Tokenizer

from tripstar.llm import packing


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def test_differencing_is_near_equal_and_keeps_every_item():
    rng = random.Random(3)
    for count in (1, 2, 7, 64):
        lengths = [rng.randrange(1, 4000) for _ in range(8 * count)]
        windows = packing.differencing(lengths, count)
        assert len(windows) == count and sorted(sum(windows, [])) == list(range(len(lengths)))
        sums = [sum(lengths[i] for i in w) for w in windows]
        assert max(sums) - min(sums) <= 400
    # The textbook case in which taking the largest first gives 8, 7 and 5 against a best of 7.
    assert packing.differencing([8, 7, 6, 5, 4], 2) in ([[0, 3], [1, 2, 4]], [[1, 2, 4], [0, 3]], [[0, 2], [1, 3, 4]], [[1, 3, 4], [0, 2]])


def test_window_count_rises_with_the_capacity_exceeded():
    assert len(packing.near_equal_windows([5, 5, 5], 8)) == 3  # two windows would hold 15 ids, but not these three items
    assert packing.near_equal_windows([], 8) == [[]]


def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark):
    rows = made_texts(7, 400) + [(900, "It's 12 <|endoftext|> à é　z\x1cq I'S o'the ('s) ΑΣ Σ. e\u0301 \x7f~ İI\u0307 À×ÉßÿÀ÷Í,à'S É's Ÿé 😀\r\nX" * 2500), (901, None), (None, "no id"), (900, "a repeated id")]
    docs = as_documents(spark, rows).repartition(3)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT])
    for size in (64, 4096):
        pieces = packing.pack_documents(docs, vocabulary_path(), size).collect()
        found, sequences = defaultdict(list), defaultdict(list)
        for p in pieces:
            ids = np.frombuffer(p.ids, "<u4").tolist()
            assert len(ids) == p.length > 0
            found[p.doc_id, p.doc_tokens].append((p.start, ids))
            sequences[p.sequence_id].append((p.offset, p.length))
        for (doc_id, doc_tokens), parts in found.items():
            whole = [i for _, ids in sorted(parts) for i in ids]
            assert len(whole) == doc_tokens and whole in expected[doc_id]
        assert len(found) == sum(map(len, expected.values()))
        for parts in sequences.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= size and at & (at - 1) == 0


def test_no_documents_and_the_checksum(spark):
    docs = as_documents(spark, [(1, "one two")])
    assert packing.pack_documents(docs.limit(0), vocabulary_path()).count() == 0
    docs.write.parquet(folder := packing_folder(spark))
    row = packing.packed_documents(spark, folder.rsplit("/", 1)[0]).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    ids = tokenizer.encode("one two", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    whole = b"".join(i.to_bytes(4, "little") for i in ids)
    assert sum(r.length for r in row) == len(ids)
    assert {r.ids_crc32 for r in row} == {zlib.crc32(whole[4 * r.start : 4 * (r.start + r.length)]) for r in row}


def packing_folder(spark) -> str:
    from tripstar.session import new_workspace

    return f"{new_workspace(spark, 'packing-test')}/documents.parquet"
