"""The stages from raw documents to token ids, on small made-up tables."""

from __future__ import annotations

import os
import sys

from llm_texts import as_documents, made_texts

from tripstar.llm import near_duplicates
from tripstar.session import new_workspace

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_a_repeated_id_removes_no_text_without_a_copy(spark):
    one, other = (t for _, t in made_texts(21, 2)[:2])
    docs = as_documents(spark, [(1, one), (5, one), (5, other), (5, other), (None, one), (None, None)])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.text)[:20] for r in kept.collect()) == sorted(str(t)[:20] for t in (one, other, None))


def test_every_stage_takes_effect(spark):
    import corpus_pipeline

    # Invented words stand for insults; the address is made up.
    clean = [(k, t) for k, t in made_texts(22, 120)[:120] if k % 6 < 5]
    toxic = [(1000 + k, f"{t} you blogwump zegfrotz " * 2) for k, t in made_texts(23, 60)[:60] if k % 6 < 5]
    passage = " ".join(f"word{k}" for k in range(30))
    extra = [(2000, clean[0][1]), (2001, f"{clean[1][1][:200]} {passage}"), (2002, f"{made_texts(24, 1)[0][1]} write to ann@mail.example now"), (2003, None)]
    folder = new_workspace(spark, "pipeline-test")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in clean + toxic + extra], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i, _ in clean + toxic], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(r.round_trip for r in tokens.values())
    assert not {i for i, _ in toxic} & tokens.keys()
    assert 2001 not in tokens and (2000 in tokens) != (clean[0][0] in tokens)
    assert tokens[2002].n_tokens > 0 and tokens[2003].n_tokens == 0
    assert len(tokens.keys() & {i for i, _ in clean}) >= len(clean) - 2
