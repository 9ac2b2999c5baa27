"""Phrase mining against counts of all phrases by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from llm_texts import made_texts
from pyspark.sql import functions as F

from tripstar.llm import collocations


def brute_force(rows: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    results = set()
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = set()
        for q, c in candidates.items():
            parts = {q[i:j] for i in range(len(q)) for j in range(i + 1, len(q) + 1)} - {q}
            inner |= {p for p in parts if len(p) > 1 and 100 * c >= 100 * f[p]}
        ranked = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            results.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return results


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(8)
    words = ["of", "The", "la", "é", "new\x1cyork", "Zürich", "x'y", "\xa0"]
    rows = [(rng.choice(["en", "de", None, ""]), t) for _, t in made_texts(8, 80)]
    for _ in range(600):
        rows.append((rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", "!"]) for _ in range(rng.randrange(40)))))
    rows += [("en", "again again " * 3000), ("en", "tail end"), ("en", "tail end"), ("fr", None), ("fr", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash")).repartition(5)
    for least, top in ((2, 50), (30, 2000)):
        found = collocations.collocations(docs, least, top).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(rows, least, top))
        assert len(found) == len({(r.lang, r.rank) for r in found}) > 50


def test_products_beyond_64_bits_and_no_documents(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, least=1).count() == 1
    row = spark.sql("SELECT CAST(1000 AS DECIMAL(4,0)) * CAST(4000000000000 AS DECIMAL(18,0)) * CAST(9000000000000000 AS DECIMAL(18,0)) div (CAST(5000000000000 AS DECIMAL(18,0)) * CAST(4000000000001 AS DECIMAL(18,0))) s").first()
    assert row.s == 1000 * 4000000000000 * 9000000000000000 // (5000000000000 * 4000000000001)
