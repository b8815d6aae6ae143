"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects texts above a cutoff.  The cutoff of a stratum is tightened step by
step as long as labelled good texts prove that the rule rejects few of them; strata
and rules share the chance of any wrong proof.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.sources.storage import shared_folder

# Good texts that all rules together may reject in a stratum, and the chance that this fails anywhere.
FALSE_REJECTION = 0.05
ERROR = 0.05

# What each rule measures, and its cutoffs from lenient to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", (0.8, 0.6, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.48, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
    "long_words": ("word_chars / greatest(n_words, 1)", (40.0, 30.0, 20.0, 15.0, 12.0, 10.0)),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for an expression that needs it in many places."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2))
    )

    def covered(pairs: Column) -> Column:
        """Equal windows are neighbours in the sorted pairs (window, place)."""
        equal = lambda i, j: F.coalesce(F.get(pairs, i)["w"] == F.get(pairs, j)["w"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: equal(i, i - 1) | equal(i, i + 1))
        places = F.transform(twice, lambda i: F.get(pairs, i)["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(pairs, covered)).otherwise(0)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_with(windows, count))


def measure(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to ``docs`` (text, ...)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = {
        "n_words": _with(words, lambda x: F.struct(F.size(x).alias("n"), _repeated_words(x).alias("r"))),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_lines": _with(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d"))),
    }
    measured = docs.withColumns(found)
    return measured.withColumns(
        {
            "n_repeat_words": F.col("n_words.r").cast("long"), "n_dup_lines": F.col("n_lines.d").cast("long"),
            "n_words": F.col("n_words.n").cast("long"), "n_lines": F.col("n_lines.n").cast("long"),
            "word_chars": F.col("word_chars").cast("long"), "n_symbols": F.col("n_symbols").cast("long"),
        }
    )


def at_most(k: int, n: int, rate: float) -> float:
    """The chance of ``k`` or fewer among ``n`` when each has the chance ``rate``."""
    if k >= n:
        return 1.0
    if k > n * rate:
        # Terms fall away from the mean: sum those on the other side.
        return 1.0 - at_most(n - k - 1, n, 1 - rate)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - rate) / rate
        k -= 1
    return min(1.0, total)


def choose_cutoffs(rejected: dict[str, list[int]], good: int, strata: int, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> dict[str, float | None]:
    """The strictest proven cutoff of each rule, or None.  ``rejected`` has the good texts
    that each cutoff rejects, of ``good`` in the stratum.

    Cutoffs are tested in a fixed order up to the first that fails, which needs no
    correction; the number of rules and strata does."""
    chosen: dict[str, float | None] = {}
    for name, counts in rejected.items():
        chosen[name] = None
        for cutoff, k in zip(RULES[name][1], counts):
            if at_most(k, good, false_rejection / len(RULES)) > error / (len(RULES) * strata):
                break
            chosen[name] = cutoff
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Rows (doc_id, the measures, base_failed, kept) for every row of ``docs`` (doc_id, text, ``stratum``).

    base_failed: fewer than 50 words, or over half of the words in repeated three-word
    windows.  Others are rejected above a cutoff proven for their stratum by ``labels``
    (doc_id, quality 0 or 1): of the texts there with quality 1, all rules together reject
    at most ``FALSE_REJECTION``, except with the chance ``ERROR``.  Too few labels prove
    nothing, and then nothing more is rejected.  Null is a stratum of its own.  Strata
    should be few (languages, sources): their counts meet on Spark's driver."""
    shared_folder(docs.sparkSession)
    given = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measure(given).drop("text").withColumn("base_failed", base).checkpoint()

    good = labels.where("quality = 1").select("doc_id").distinct()
    known = measured.where("not base_failed").join(good, "doc_id", "left_semi")
    above = [F.sum((F.expr(measured_) > cutoff).cast("long")) for measured_, cutoffs in RULES.values() for cutoff in cutoffs]
    counts = known.groupBy("stratum").agg(F.count("*"), *above).collect()
    rows = []
    for name, n, *rejected in counts:
        left = iter(rejected)
        chosen = choose_cutoffs({rule: [next(left) for _ in cutoffs] for rule, (_, cutoffs) in RULES.items()}, n, len(counts))
        rows.append((name, *chosen.values()))
    shape = "stratum string, " + ", ".join(f"_{rule} double" for rule in RULES)
    cutoffs = docs.sparkSession.createDataFrame(rows, shape)

    judged = measured.join(F.broadcast(cutoffs), "stratum", "left")
    failed = F.lit(False)
    for rule, (measured_, _) in RULES.items():
        failed = failed | F.coalesce(F.expr(measured_) > F.col(f"_{rule}"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~failed).alias("kept")
    )
