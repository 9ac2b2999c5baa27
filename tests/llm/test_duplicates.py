"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import itertools
import re

import corpus_pipeline
import numpy as np
from llm_texts import as_documents, made_texts

from tripstar.llm import near_duplicates, repeated_passages
from tripstar.llm.components import connected_components


def _lower(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", folded)


def _components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark):
    rows = made_texts()
    sets = {}
    for i, text in rows:
        words = _lower(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _components(links, list(sets))
    assert len(set(expected.values())) < len(rows) - 8
    for block in (near_duplicates.BLOCK_SHINGLES, 100):  # one block for each cluster, and many
        found = near_duplicates.near_duplicates(as_documents(spark, rows), block_shingles=block).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
        assert all(r.kept == (r.doc_id == expected[r.doc_id]) for r in found)


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs)
    assert found.where("kept").count() == 3
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    changed = [*words[:-11], *(f"x{k}" for k in range(11))]  # 89 of 111 shingles are shared
    docs = as_documents(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, "other text")])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_linked_sets_in_a_large_group_of_variants():
    rng = np.random.default_rng(1)
    base = np.arange(150, dtype=np.uint64)
    sets = []
    for k in range(120):  # variants with a few or many own elements
        own = base.copy()
        changed = rng.choice(150, rng.integers(1, 30), replace=False)
        own[changed] = 1000 * (k + 1) + changed.astype(np.uint64)
        sets.append(np.unique(own))
    plain = [set(s.tolist()) for s in sets]
    links = [(a, b) for a, b in itertools.combinations(range(120), 2) if 100 * len(plain[a] & plain[b]) >= 85 * len(plain[a] | plain[b])]
    expected = _components(links, list(range(120)))
    assert near_duplicates.link_sets(sets).tolist() == [expected[k] for k in range(120)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long").repartition(5)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}


def test_repeated_passages_match_all_windows(spark):
    rows = made_texts(1)
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    for group in (1000, 7):  # all in one group, and spread over many
        found = repeated_passages.remove_repeats(as_documents(spark, rows), group_docs=group).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert repeated_passages.remove_repeats(as_documents(spark, rows).limit(0)).count() == 0
