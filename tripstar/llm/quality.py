"""Quality of documents by weak supervision: rules vote, and their accuracies are learnt.

Each rule calls a text good, calls it bad, or abstains. Expectation-
maximisation over all documents estimates how often every rule votes each way
on good and on bad texts, and so turns the votes of a document into the
probability that it is good. Documents with equal votes are equal to the
model, so it needs only the count of every combination of votes, of which there
are a bounded number however many documents there are. Only DataFrame functions
are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace

LEAST_WORDS = 50
REPEATED_PERCENT = 50
KEEP = 0.5
ROUNDS = 100
# What the rules are known to be like, which keeps the two classes from turning
# into two kinds of bad text. None calls more good texts bad than the first share,
# and as a text is often bad in one respect only, a rule passes bad texts at
# least the second share as often as good ones.
MOST_BLAMED = 0.005
LEAST_PASSED = 0.8

_WORD = r"[^\x20\x09-\x0D]+"

# name: (value, at least this is bad, at most this is good). Between them, the
# rule abstains. Ratios are of a text's words, lines or characters.
RULES = {
    "symbols": ("n_symbols / n_words", 0.10, 0.02),
    "capitals": ("n_capitals / word_chars", 0.40, 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.30, 0.10),
    "repeated_lines": ("n_dup_lines / n_lines", 0.30, 0.10),
    "few_distinct_words": ("1 - n_distinct / n_words", 0.80, 0.60),
    "odd_word_length": ("abs(word_chars / n_words - 6)", 6.0, 3.0),
}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first time included."""

    def window(i: Column) -> Column:
        """A hash of the window's words, and its place."""
        three = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(three.alias("hash"), i.alias("place"))

    def same(one: Column, two: Column) -> Column:
        """Equal windows; words are compared only where the hashes are equal."""
        equal = one["hash"] == two["hash"]
        for k in range(3):
            equal &= F.get(words, one["place"] + k) == F.get(words, two["place"] + k)
        return equal

    def twice(w: Column) -> Column:
        """Places of windows that equal a neighbour in sorted order."""
        return F.transform(F.filter(w, lambda x, k: same(x, F.get(w, k + 1)) | same(x, F.get(w, k - 1))), lambda x: x["place"].cast("long"))

    def add(state: Column, place: Column) -> Column:
        fresh = F.least(F.lit(3), place + 3 - state["end"])
        return F.struct((place + 3).alias("end"), (state["n"] + fresh).alias("n"))

    # A lambda variable holds the sorted array, which is thus computed once.
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    found = F.sort_array(F.transform(F.array(windows), twice)[0])
    zero = F.lit(0).cast("long")
    count = F.aggregate(found, F.struct(zero.alias("end"), zero.alias("n")), add, lambda s: s["n"])
    return F.when(F.size(words) >= 3, count).otherwise(0)


def features(docs: DataFrame) -> DataFrame:
    """Counts of each text; null and empty texts count nothing."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))

    def kept(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    of_lines = F.transform(F.array(lines), lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))[0]
    return docs.select(
        "doc_id",
        F.transform(F.array(words), counts)[0].alias("w"),
        of_lines.alias("l"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"\P{Lu}+").alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals")


def votes() -> Column:
    """One letter for each rule: g(ood), b(ad) or - (abstains)."""
    each = []
    for value, bad, good in RULES.values():
        share = F.expr(f"try_divide({value.replace(' / ', ', ')})" if value.count("/") == 1 and "-" not in value else f"if(n_words > 0, {value}, null)")
        each.append(F.when(share >= bad, "b").when(share <= good, "g").otherwise("-"))
    return F.concat(*each)


def learn(counts: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability of being good for each combination of votes, by expectation-maximisation.

    Starts from the belief that a text which any rule calls bad is bad. A rule
    that abstains is no evidence either way.
    """
    good = {v: 0.1 if "b" in v else 0.9 for v in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        prior = (sum(good[v] * n for v, n in counts.items()) + 1) / (total + 2)
        chance = []  # of each vote of each rule, on good and on bad texts
        for k in range(len(next(iter(counts), ""))):
            seen = {(vote, side): 0.5 for vote in "gb-" for side in (0, 1)}
            for v, n in counts.items():
                seen[v[k], 1] += good[v] * n
                seen[v[k], 0] += (1 - good[v]) * n
            sums = [sum(seen[vote, side] for vote in "gb-") for side in (0, 1)]
            each = {key: n / sums[key[1]] for key, n in seen.items()}
            each["b", 1] = min(each["b", 1], MOST_BLAMED)
            each["g", 0] = max(each["g", 0], LEAST_PASSED * each["g", 1])
            chance.append(each)
        before = good
        good = {}
        for v in counts:
            odds = math.log(prior / (1 - prior)) + sum(math.log(chance[k][x, 1] / chance[k][x, 0]) for k, x in enumerate(v) if x != "-")
            good[v] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if all(abs(good[v] - before[v]) < 1e-6 for v in counts):
            break
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document: its counts, base_failed, p_good and kept.

    ``docs`` needs doc_id and text; other columns are ignored. A text fails
    the base rules if it has fewer than 50 words (null and empty texts do) or if
    more than half of its words are repeated; others are kept if their
    probability of being good is at least one half.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "quality")
    features(docs).withColumn("votes", votes()).write.parquet(f"{folder}/features")
    voted = spark.read.parquet(f"{folder}/features")
    enough = F.col("n_words") >= LEAST_WORDS
    # At most three to the power of the number of rules rows.
    counts = {row["votes"]: row["count"] for row in voted.where(enough).groupBy("votes").count().collect()}
    learnt = learn(counts) if counts else {"": 0.5}
    p_good = F.create_map(*(F.lit(x) for pair in learnt.items() for x in pair))[F.col("votes")]
    failed = ~enough | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), F.coalesce(p_good, F.lit(0.0)).alias("p_good")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
