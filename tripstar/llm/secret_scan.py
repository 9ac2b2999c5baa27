"""Secrets in every version of every text, scanned once per distinct content and rule.

Texts are blobs addressed by the SHA-256 of their content. A ledger table
remembers which rule versions have seen which blob and what they found, so a
run scans only pairs of blob and rule version that are new. Findings are joined
back to every path that holds the blob.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace
from . import spans as sp

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Rule(NamedTuple):
    """A kind of secret; raise ``version`` when the pattern changes, to scan all blobs again."""

    kind: str
    pattern: str
    version: int = 1
    least_value: int = 0  # characters that group 1 needs

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", ASSIGN, least_value=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}+"),
    Rule("hex", r"[0-9a-f]{16,}+"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]{1,64}:[^\s/:@]{4,64}@"),
)
_LEDGER = f"blob binary, rules array<string>, spans {sp.SPANS}"


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _long_enough(rule: Rule, span: Column) -> Column:
    return F.length(F.regexp_extract(span["match"], rule.pattern, 1)) >= rule.least_value


def _scan(text: Column, rules: tuple[Rule, ...], due: Column) -> Column:
    found = []
    for rank, rule in enumerate(rules):
        spans = sp.find_spans(text, rule.pattern, rule.kind, rank)
        if rule.least_value:
            spans = F.filter(spans, partial(_long_enough, rule))
        found.append(F.when(F.array_contains(due, rule.key), spans).otherwise(F.array().cast(sp.SPANS)))
    return F.concat(*found)


def scan_versions(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Rows (doc_id, blob, spans): current findings in every row of ``docs``.

    ``docs`` needs doc_id (a path or version id, which may repeat) and text;
    other columns are ignored; a null text counts as empty. ``ledger`` is a
    folder that is created by the first run and appended to by later ones. A
    run that stops halfway leaves no entry, so the next one repeats its work.
    """
    spark = docs.sparkSession
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"))
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    due = (
        versions.groupBy("blob")
        .agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    due.select("blob", "rules", _scan(F.col("text"), rules, F.col("rules")).alias("spans")).write.mode("append").parquet(ledger)

    # A kind's older versions stay in the ledger but no longer count.
    current = F.create_map(*(x for rule in rules for x in (F.lit(rule.kind), F.lit(rule.key))))
    findings = (
        _read_ledger(spark, ledger)
        .where(F.size("spans") > 0)
        .withColumn("spans", F.filter("spans", lambda s: F.array_contains("rules", current[s["kind"]])))
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    return versions.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(sp.SPANS)).alias("spans")
    )


def secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Per row of ``docs``: secrets of each base kind, their digest, and a list of all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return scan_versions(docs, ledger).select(
        "doc_id",
        *(sp.count_kind(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(sp.listed(base).cast("binary"), 256).alias("base_sha256"),
        sp.listed(F.col("spans")).alias("spans"),
    )


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, with a new ledger."""
    ledger = new_workspace(spark, "secrets") + "/ledger"
    return secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), ledger)
