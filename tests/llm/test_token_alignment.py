"""Alignment of two tokenizers against a byte-by-byte version over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from llm_texts import as_documents, made_texts
from tokenizers import Tokenizer

from tripstar.llm import token_alignment as ta

ODD_TEXTS = [
    " leading", "trailing ", "  two  spaces  ", "\n\n a \n b\r\n", "naïve 😀 한국어 𒀀𒀁x", "a <|endoftext|> b </s> <s>", "x▁y", "tab\t \tq",
    "don't 12345", "  nbsp 　 wide", "é q̣̇", "\x00 zero \x1c \x7f", "a  b", "﻿mark", "ﬁ ligature ½",
]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, ta.BYTE_VOCABULARY), os.path.join(folder, ta.PIECE_MODEL)


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Give every byte its token under each vocabulary, then compare byte by byte."""
    a = Tokenizer.from_file(paths()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    values = ta.byte_characters()
    every, results = Counter(), []
    for text in texts:
        whole = f" {text}".encode()
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(values[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
            results.append(None)
            continue
        a_of = [k for k, t in enumerate(a_tokens) for _ in t]
        b_of = [k for k, t in enumerate(b_tokens) for _ in t]
        links = Counter((a_ids[i], b_ids[j]) for i, j in set(zip(a_of, b_of)))
        every += links
        cuts = [0] + [k + 1 for k in range(len(whole)) if k + 1 == len(whole) or (a_of[k] != a_of[k + 1] and b_of[k] != b_of[k + 1])]
        groups = [
            "|".join(",".join(str(ids[t]) for t in sorted(set(of[x:y]))) for ids, of in ((a_ids, a_of), (b_ids, b_of)))
            for x, y in zip(cuts, cuts[1:])
        ]
        results.append((len(a_ids), len(b_ids), groups, links))
    most = {}
    for (_, j), n in every.items():
        most[j] = max(n, most.get(j, 0))
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else (
            r[0], r[1], len(r[2]), sum(r[3].values()), sum(n for p, n in r[3].items() if every[p] == most[p[1]]),
            sum(n * every[p] for p, n in r[3].items()), hashlib.sha256(";".join(r[2]).encode()).hexdigest())
        for r in results
    ]


def test_equals_whole_texts_byte_by_byte(spark):
    rows = made_texts(11, 40) + [(1000 + k, t) for k, t in enumerate(ODD_TEXTS)]
    expected = {doc_id: found for (doc_id, _), found in zip(rows, brute_force([t for _, t in rows]))}
    found = ta.alignment_summary(as_documents(spark, rows).repartition(4), *paths()).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:] == expected[row.doc_id], rows[[i for i, _ in rows].index(row.doc_id)]
    assert expected[1006][0] == 0 < expected[1005][0]


def test_repeated_and_missing_ids_and_no_documents(spark):
    docs = as_documents(spark, [(1, "same id"), (1, "other text"), (None, "no id")])
    found = ta.alignment_summary(docs, *paths()).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"] and all(r.n_links > 0 for r in found)
    assert ta.alignment_summary(docs.limit(0), *paths()).count() == 0
