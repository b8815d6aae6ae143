"""Secrets in a history of texts, scanned once for each content and rule version.

A ledger names every scanned content by its hash.  A new delivery scans only contents,
or rule versions, that the ledger lacks; findings are then joined back to all paths
that have or had the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; one counts if its ``group`` has
    at least ``least`` characters.  A changed rule needs a new version."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

SCANNED = "blob string, rule string"
FINDINGS = "blob string, rule string, kind string, start long, end long"


def create_ledger(spark: SparkSession, folder: str) -> str:
    """Two empty tables in a new folder that all executors reach."""
    spark.createDataFrame([], SCANNED).write.parquet(f"{folder}/scanned")
    spark.createDataFrame([], FINDINGS).write.parquet(f"{folder}/findings")
    return folder


def _blob() -> Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """Each match of the rule with the text before it, back to the last match."""
    pattern = F.lit(rule.pattern)
    unseen = ~F.array_contains("seen", rule.key) & F.col("text").rlike(rule.pattern)
    found = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    sizes = F.transform(found, lambda x: F.struct(*(F.length(x[y]).cast("long").alias(y) for y in ("gap", "match", "secret"))))
    return F.struct(
        F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"), F.when(unseen, sizes).alias("sizes")
    )


def update_ledger(history: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger in ``folder`` lacks of ``history`` (path, text, ...), and add it.

    Findings are saved before the contents that they come from are marked as scanned: after
    a stop in between, these are scanned again, and readers drop the repeated findings."""
    spark = history.sparkSession
    seen = spark.read.parquet(f"{folder}/scanned").groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    named = history.select("path", "text", _blob().alias("blob"))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    # One path for each content that some rule hasn't seen.
    first = named.groupBy("blob").agg(F.min(F.coalesce(F.col("path").cast("string"), F.lit(""))).alias("_path"))
    first = first.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    first = first.where(F.size(F.array_except(wanted, "seen")) > 0).checkpoint()
    texts = named.withColumn("_path", F.coalesce(F.col("path").cast("string"), F.lit(""))).join(first, ["blob", "_path"])

    found = texts.select("blob", F.explode(F.array(*map(_matches, rules))).alias("_r")).where("_r.sizes is not null")
    found = found.select("blob", "_r.rule", "_r.kind", "_r.least", F.posexplode("_r.sizes").alias("_at", "_s"))
    upto = Window.partitionBy("blob", "rule").orderBy("_at")
    # The last gap has no match after it.  Repeated rows of one path and text repeat their matches.
    found = found.where("_s.match is not null").distinct()
    found = found.withColumn("end", F.sum(F.col("_s.gap") + F.col("_s.match")).over(upto))
    found = found.where("_s.secret >= least").select("blob", "rule", "kind", (F.col("end") - F.col("_s.match")).alias("start"), "end")
    found.write.mode("append").parquet(f"{folder}/findings")
    scanned = first.select("blob", F.explode(F.array_except(wanted, "seen")).alias("rule"))
    scanned.write.mode("append").parquet(f"{folder}/scanned")


def secrets_by_path(history: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets``, an array of (start, kind, end) sorted by start and the order of
    ``rules``, to all rows of ``history`` (path, text, ...): characters, the end excluded.
    It is empty without findings; a null text is empty."""
    findings = history.sparkSession.read.parquet(f"{folder}/findings").where(F.col("rule").isin([rule.key for rule in rules])).distinct()
    order = F.array_position(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("kind"))
    by_blob = findings.groupBy(F.col("blob").alias("_blob")).agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("_order"), "kind", "end"))).alias("secrets")
    )
    joined = history.drop("secrets").withColumn("_blob", _blob()).join(by_blob, "_blob", "left").drop("_blob")
    found = F.transform("secrets", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return joined.withColumn("secrets", F.coalesce(found, F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")))


def redacted(text: str, secrets: str) -> Column:
    """The text with every secret replaced by ``[secret]``; secrets that overlap become one."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def step(done: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= done["at"], F.concat(F.substr(whole, done["at"] + 1, x["start"] - done["at"]), F.lit("[secret]")))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], F.coalesce(gap, F.lit(""))).alias("text"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    joined = F.aggregate(secrets, start, step, lambda done: F.concat(done["text"], F.substr(whole, done["at"] + 1)))
    return F.when(F.size(secrets) > 0, joined).otherwise(F.col(text))
