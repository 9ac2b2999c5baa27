"""Personal data in documents: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They seed a bootstrap: the word before an identifier is a lexical pattern, and
a graph links such words with the identifiers they precede. Words that
nearly always introduce identifiers gain confidence, pass it on to the other
identifiers that they precede, and so on; confident words then reveal
identifiers of forms that no fixed pattern knows. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace
from . import spans as sp
from .numbered_rows import number_rows

# Possessive quantifiers and the starts of runs keep long runs linear in time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token with a digit that may be an identifier of a form not listed above.
IDENTIFIER = r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9@._+-]{6,}+"
KINDS = ("email", "ip", "card", "phone")

ROUNDS = 3
# A context word counts if so many distinct believed identifiers follow it, and
# it is trusted if its confidence (0 to 1) reaches the threshold.
LEAST_SEEDS = 3
CONFIDENCE = 0.5
BROADCAST_WORDS = 200_000
_WORD = r"[^\x20\x09-\x0D]+"


def passes_luhn(number: Column) -> Column:
    """Whether the checksum of a card number's digits is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(number, F.length(number) - place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of all four fixed kinds in a text."""
    cards = F.filter(sp.find_spans(text, CARD, "card", 2), lambda s: (F.length(sp.digits(s["match"])) <= 19) & passes_luhn(sp.digits(s["match"])))
    ips = F.filter(
        sp.find_spans(text, IP, "ip", 1),
        lambda s: F.forall(F.split(s["match"], r"\."), lambda part: part.try_cast("double") <= 255),
    )
    phones = F.filter(sp.find_spans(text, PHONE, "phone", 3), lambda s: F.length(sp.digits(s["match"])).between(10, 15))
    return F.concat(sp.find_spans(text, EMAIL, "email", 0), ips, cards, phones)


def with_context(text: Column, spans: Column) -> Column:
    """Each span with the lower-case word before it, null at the start of a line."""

    def before(s: Column) -> Column:
        left = F.substr(text, F.greatest(s["start"] - 40, F.lit(0)) + 1, F.least(s["start"], F.lit(40)))
        return F.regexp_extract(left, r"([^\x20\x09-\x0D]+)[\x20\x09]*$", 1)

    return F.transform(spans, lambda s: F.struct(F.nullif(F.lower(before(s)), F.lit("")).alias("before"), s.alias("span")))


def trusted_words(found: DataFrame, docs: DataFrame, rounds: int) -> DataFrame:
    """Context words (before, confidence) scored over the graph of words and identifiers.

    A word's confidence is the share of its identifiers that are believed,
    times how often it introduces identifiers at all. Belief comes from the
    fixed patterns and from the other words before the same identifier, so
    trust spreads from word to word until no further word gains it.
    """
    links = (
        found.select(F.explode("seeds").alias("x"), F.lit(1).alias("known"))
        .union(found.select(F.explode("others").alias("x"), F.lit(0).alias("known")))
        .select("x.before", F.col("x.span.match").alias("match"), "known")
        .where("before is not null")
        .groupBy("before", "match")
        .agg(F.max("known").alias("known"), F.count("*").alias("n"))
        .checkpoint()
    )
    identifiers = links.groupBy("match").agg(F.max("known").alias("sure"), F.count("*").alias("words"))
    open_links = F.col("sure").eqNullSafe(0) & (F.col("words") > 1)
    placed = links.join(identifiers.where("sure = 1 or words > 1"), "match", "left")
    words = placed.groupBy("before").agg(
        F.count("*").alias("size"), F.sum("n").alias("followed"), F.sum(F.coalesce("sure", F.lit(0))).alias("seeds"), F.count_if(open_links).alias("open")
    )
    # No other word can ever have enough support.
    words = words.where(F.col("seeds") + F.col("open") >= LEAST_SEEDS).checkpoint()
    wanted = words.select("before")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_WORDS else wanted
    # How often each word occurs at all: one that mostly precedes other things says little.
    occurring = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("before"))
    times = occurring.join(wanted, "before", "left_semi").groupBy("before").agg(F.count("*").alias("times"))
    words = words.join(times, "before").withColumn("share", F.least(F.col("followed") / F.col("times"), F.lit(1.0))).checkpoint()
    edges = placed.where(open_links).select("before", "match").join(words.select("before"), "before", "left_semi").checkpoint()

    gained = words.select("before", F.lit(0.0).alias("belief"), F.lit(0).alias("believed"))
    trusted, done = -1, 0
    while True:
        backed = (F.col("seeds") + F.coalesce("belief", F.lit(0.0))) / F.col("size")
        confidence = F.lit(0.0)
        for _ in range(rounds):  # a trusted word is evidence for the identifiers after it
            confidence = F.col("share") * (F.col("backed") + (1 - F.col("backed")) * confidence)
        enough = F.col("seeds") + F.coalesce("believed", F.lit(0)) >= LEAST_SEEDS
        scored = words.join(gained, "before", "left").withColumn("backed", backed).select("before", F.when(enough, confidence).otherwise(0.0).alias("confidence")).checkpoint()
        before, trusted, done = trusted, scored.where(F.col("confidence") >= CONFIDENCE).count(), done + 1
        if trusted <= before and done >= rounds:
            return scored.where(F.col("confidence") >= CONFIDENCE)
        doubts = edges.join(scored, "before").select("before", "match", F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6))).alias("doubt"))
        belief = 1 - F.exp(F.col("total") - F.col("doubt"))  # without the word's own part
        gained = (
            doubts.join(doubts.groupBy("match").agg(F.sum("doubt").alias("total")), "match")
            .groupBy("before")
            .agg(F.sum(belief).alias("belief"), F.count_if(belief >= CONFIDENCE).alias("believed"))
        )


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Rows (doc_id, base, added): spans by fixed patterns, and by learnt contexts.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no spans. Added spans have the kind ``context`` and never
    overlap a base span. Every row has its own result, also if its doc_id is
    null or repeated.
    """
    folder = new_workspace(docs.sparkSession, "personal-data")
    text = F.col("text")
    placed = docs.select("doc_id", "text", base_spans(text).alias("base"), sp.find_spans(text, IDENTIFIER, "context", 4).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    row = F.monotonically_increasing_id().alias("row")
    placed.select(row, "doc_id", "base", with_context(text, F.col("base")).alias("seeds"), with_context(text, apart).alias("others")).write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")
    added = (
        found.select("row", F.explode("others").alias("x"))
        .select("row", "x.before", "x.span")
        .join(trusted_words(found, docs, rounds), "before")
        .groupBy("row")
        .agg(F.collect_list("span").alias("added"))
    )
    return found.select("row", "doc_id", "base").join(added, "row", "left").select("doc_id", "base", F.coalesce("added", F.array().cast(sp.SPANS)).alias("added"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``<EMAIL>``.

    A column ``n_chars``, if there is one, gets the new length of the text.
    Rows are told apart by a number of their own, so doc_id may be null or repeated.
    """
    rows = number_rows(docs, f"{new_workspace(docs.sparkSession, 'redaction')}/documents")
    found = find_personal_data(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), F.concat("base", "added").alias("spans"))
    both = rows.join(found.where(F.size("spans") > 0), "row", "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(sp.redact(F.col("doc.text"), F.col("spans")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return both.select(*(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind, their digest, and a list of all spans."""
    return find_personal_data(docs).select(
        "doc_id",
        *(sp.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(sp.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        sp.listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_context"),
    )


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
