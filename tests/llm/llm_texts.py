"""Small made-up documents with copies, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def made_texts(seed: int = 0, count: int = 60) -> list[tuple[int, str | None]]:
    """Random sentences; every sixth text is a near copy, others share a passage of twenty words."""
    rng = random.Random(seed)
    words = [a + b for a in ("ta", "ri", "Mo", "né", "ku") for b in ("la", "ren", "St", "ßi", "po", "xa", "vid")]
    shared = [rng.choice(words) for _ in range(20)]
    texts: list[tuple[int, str | None]] = []
    for k in range(count):
        if k % 6 == 5:
            own = texts[k - 1][1].split(" ")
            own[rng.randrange(len(own))] = f"new{k}"
        else:
            own = [rng.choice(words) + rng.choice(words) for _ in range(rng.randrange(60, 150))]
            if k % 4 == 0:
                own[10:10] = shared
        texts.append((k, " ".join(own)))
    odd = [None, "", " \n\t ", "one", "Two words", texts[0][1], texts[0][1], "again " * 3000, "x" * 50_000]
    return texts + list(enumerate(odd, start=count))


def as_documents(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    """The texts as a table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keys string, part int")
