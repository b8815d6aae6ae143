"""Fixed-size random samples per stratum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.operators.skew import broadcast_if_small
from registro.schemas import KEY
from registro.sources.storage import shared_folder

_TWO_63 = float(2**63)


def uniform(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) fixed by the row's values and the
    seed, so a recomputed task draws the same numbers."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.abs(h.cast("double")) / F.lit(_TWO_63)


def stratified_site_sample(sites: DataFrame, n: int = 100, seed: int = 17, oversample: float = 4.0) -> DataFrame:
    """Exactly min(n, population) distinct KEYs per state (NULL a state),
    each KEY equally likely: the n KEYs of smallest random number.

    The population is never sorted whole: a per-state threshold, derived
    from an approximate population count, keeps about ``oversample * n`` KEYs
    per state in a map-side filter, and only those survivors are ranked.  A
    state that kept fewer than n KEYs while holding more is redrawn with a
    larger threshold, so the result is always exact.
    """
    shared_folder(sites.sparkSession)
    pairs = sites.select("uf", *KEY).withColumn("_r", uniform(seed, "uf", *KEY))
    sizes = pairs.groupBy("uf").agg(F.approx_count_distinct(F.struct(*KEY), 0.02).alias("_pop"))
    factor = oversample
    while True:
        cut = broadcast_if_small(
            sizes.select("uf", F.least(F.lit(1.0), F.lit(factor * n) / F.col("_pop")).alias("_cut"))
        )
        kept = (
            pairs.join(cut, pairs["uf"].eqNullSafe(cut["uf"]))
            .drop(cut["uf"])
            .where((F.col("_cut") >= 1.0) | (F.col("_r") < F.col("_cut")))
            .select("uf", *KEY, "_r", "_cut")
            .distinct()
        )
        order = Window.partitionBy("uf").orderBy("_r", *KEY)
        ranked = kept.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).checkpoint()
        counts = ranked.groupBy(F.col("uf").alias("_uf")).agg(F.count(F.lit(1)).alias("_k"))
        short = (
            cut.join(counts, cut["uf"].eqNullSafe(counts["_uf"]), "left")
            .where((F.col("_cut") < 1.0) & (F.coalesce(F.col("_k"), F.lit(0)) < n))
            .limit(1)
            .count()
        )
        if short == 0:
            return ranked.select("uf", *KEY)
        factor *= 4
