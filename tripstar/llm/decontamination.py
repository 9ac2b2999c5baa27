"""Benchmark passages in training documents, found with a positional inverted index.

Postings (term, document, position) of the benchmark's terms are stored once.
Every window of a benchmark item is looked up by its two rarest terms: their
posting lists, each shifted by the term's place in the item, are intersected,
and the few places that remain are compared with the document word by word.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace
from .numbered_rows import number_rows

WINDOW = 10
# Words by which two terms may be out of place in a proximity match.
SLACK = 3
# Terms of a benchmark up to which its vocabulary is sent to every executor.
BROADCAST_TERMS = 500_000
# Ids of documents up to which they are sent to every executor (8 bytes each).
BROADCAST_IDS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters, digits and everything beyond ASCII, once A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = "\0"  # posting that holds a document's number of words


def words_of(text: Column) -> Column:
    """The words of a text whose letters are lower case; none if it is null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct word sequences of the benchmark: phrase, words, item_ids, width of a window."""
    items = benchmark.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("words"))
    return (
        items.where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.xxhash64("words").alias("phrase"), "words", "item_ids", F.least(F.size("words"), F.lit(window)).alias("width"))
    )


def store_postings(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``terms`` over whole documents, and read it back."""
    words = F.concat(words_of(F.translate("text", UPPER, LOWER)), F.array(F.lit(_END)))
    vocabulary = terms.select(F.explode(F.array("term", F.lit(_END))).alias("term")).distinct()
    if vocabulary.count() <= BROADCAST_TERMS:
        vocabulary = F.broadcast(vocabulary)
    exploded = docs.select("doc_id", F.posexplode(words).alias("position", "term"))
    exploded.join(vocabulary, "term").select("term", "doc_id", "position").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rarest_pairs(found: DataFrame, postings: DataFrame) -> DataFrame:
    """Per phrase, the places of each window's two rarest terms, once per distinct pair."""
    counts = postings.where(F.col("term") != _END).groupBy("term").agg(F.count("*").alias("n"))
    placed = found.select("phrase", "width", F.posexplode("words").alias("place", "term"))
    ranked = placed.join(counts, "term", "left").groupBy("phrase", "width").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms")
    )
    starts = F.explode(F.sequence(F.lit(0), F.size("terms") - F.col("width"))).alias("start")
    window = F.expr("array_sort(transform(slice(terms, start + 1, width), t -> struct(t.n, t.place, t.term)))")
    return (
        ranked.select("phrase", "width", "terms", starts)
        .select("phrase", window.alias("w"))
        .select("phrase", F.col("w")[0].alias("one"), F.expr("coalesce(get(w, 1), w[0])").alias("two"))
        .where("one.n > 0 and two.n > 0")
        .distinct()
    )


def candidate_places(pairs: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """Where two rarest terms of a window occur at about the right distance.

    Rows (doc_id, phrase, starts): the places in the document at which the
    phrase would begin, if both terms agree on it exactly; else none.
    """
    lists = pairs.select(
        "phrase",
        F.col("one.place").alias("first"),
        F.col("two.place").alias("second"),
        F.explode(F.array(F.struct("one.term", "one.place", F.lit(True).alias("rarest")), F.struct("two.term", "two.place", F.lit(False).alias("rarest")))).alias("t"),
    ).select("phrase", "first", "second", "t.*")
    if pairs.count() <= BROADCAST_TERMS:
        # Only postings of rare terms move, once, to their document's task;
        # there they meet the pairs, which are many for each posting.
        rare = F.broadcast(lists.select("term").distinct())
        postings = postings.join(rare, "term", "left_semi").repartition("doc_id")
        lists = F.broadcast(lists)
    shifted = postings.join(lists, "term").select("doc_id", "phrase", "first", "second", "rarest", (F.col("position") - F.col("place")).alias("start"))
    # Neighbouring stretches overlap, so that close places always share one.
    near = shifted.withColumn(
        "stretch", F.explode(F.array(F.floor(F.col("start") / (2 * slack + 2)) * 2, F.floor((F.col("start") + slack + 1) / (2 * slack + 2)) * 2 + 1))
    )
    return (
        near.groupBy("doc_id", "phrase", "first", "second", "stretch")
        .agg(
            F.collect_set(F.when(F.col("rarest"), F.col("start"))).alias("a"),
            F.collect_set(F.when(~F.col("rarest"), F.col("start"))).alias("b"),
        )
        .where("size(a) > 0 and size(b) > 0")
        .select("doc_id", "phrase", F.array_intersect("a", "b").alias("starts"))
    )


def phrase_matches(docs: DataFrame, found: DataFrame, places: DataFrame) -> DataFrame:
    """Rows (doc_id, phrase, start, width): windows that occur word for word, at that word."""
    starts = places.select("doc_id", "phrase", F.explode("starts").alias("begin")).distinct()
    phrase_begins = starts.groupBy("doc_id", "phrase").agg(F.collect_list("begin").alias("begins"))
    gathered = phrase_begins.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "begins")).alias("candidates"))
    ids = starts.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    # Texts are split after the join, since their words take several times the room.
    split = texts.join(gathered, "doc_id").select("doc_id", "candidates", words_of(F.translate("text", UPPER, LOWER)).alias("text_words"))
    same = """
        flatten(transform(begins, b -> transform(
            filter(sequence(0, size(words) - width), s ->
                b + s >= 0 and slice(text_words, b + s + 1, width) = slice(words, s + 1, width)),
            s -> b + s)))
    """
    return (
        split.select("doc_id", "text_words", F.inline("candidates"))
        .join(found, "phrase")
        .select("doc_id", "phrase", "item_ids", "width", F.explode(F.array_distinct(F.expr(same))).alias("start"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Per document, how much of it is benchmark text.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns doc_id, n_words, n_hit (words inside a window
    of ``window`` item words that occurs in the document; an item with fewer
    words is one window), n_items, items_sha256 (digest of the sorted item
    ids), contaminated, and n_near: phrases of which two rare terms of a window
    occur within ``slack`` words of their distance. Null and empty texts have
    no words. Items with a null id are searched for but not listed. Every row
    has its own result, also if its doc_id is null or repeated.
    """
    rows = number_rows(docs.select("doc_id", "text"), f"{new_workspace(docs.sparkSession, 'decontamination')}/documents")
    found = search_rows(rows, benchmark, window, slack)
    return rows.select("row", "doc.doc_id").join(found, "row").drop("row")


def search_rows(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """The figures of ``contamination`` for numbered documents, by row."""
    docs = rows.select(F.col("row").alias("doc_id"), "doc.text")
    spark = docs.sparkSession
    folder = new_workspace(spark, "decontamination")
    phrases(benchmark, window).write.parquet(f"{folder}/phrases")
    found = spark.read.parquet(f"{folder}/phrases")
    terms = found.select(F.explode("words").alias("term"))
    postings = store_postings(docs, terms, f"{folder}/postings")
    rarest_pairs(found, postings).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    candidate_places(pairs, postings, slack).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    matches = phrase_matches(docs, found, places)
    words = matches.select("doc_id", F.explode(F.expr("sequence(start, start + width - 1)")).alias("word")).distinct()
    hits = words.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = (
        matches.select("doc_id", F.explode("item_ids").alias("item_id"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    near = places.groupBy("doc_id").agg(F.countDistinct("phrase").alias("n_near"))
    totals = postings.where(F.col("term") == _END).select("doc_id", F.col("position").cast("long").alias("n_words"))
    return (
        totals.join(hits.join(items, "doc_id", "left").join(near, "doc_id", "full"), "doc_id", "left")
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .select(
            F.col("doc_id").alias("row"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage."""
    rows = number_rows(docs, f"{new_workspace(docs.sparkSession, 'decontamination')}/documents")
    leaks = search_rows(rows, benchmark).where("contaminated").select("row")
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
