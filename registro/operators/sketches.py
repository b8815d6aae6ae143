"""Approximate aggregates built on mergeable sketches, with an exact pass
where the estimate must be exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.operators.skew import broadcast_if_small


def approx_distinct_companies_by_municipio(
    sites: DataFrame, rsd: float = 0.01, exact_below: int = 1_000
) -> DataFrame:
    """Distinct company roots per municipality.

    A HyperLogLog++ sketch per municipality is merged across partitions, so
    only sketches cross the network.  Groups whose estimate is below
    ``exact_below`` are recounted exactly: their distinct (municipality, root)
    pairs are few by construction.  The small-group list (one row per such
    municipality) is broadcast once its size is checked.
    """
    estimates = sites.groupBy("municipio").agg(F.approx_count_distinct("cnpj_basico", rsd).alias("_est"))
    small = broadcast_if_small(estimates.where(F.col("_est") < exact_below).select(F.col("municipio").alias("_m")))
    pairs = sites.select("municipio", "cnpj_basico")
    exact = (
        pairs.join(small, pairs["municipio"].eqNullSafe(small["_m"]), "left_semi")
        .distinct()
        .groupBy(F.col("municipio").alias("_m"))
        .agg(F.count("cnpj_basico").alias("_exact"))
    )
    joined = estimates.join(exact, estimates["municipio"].eqNullSafe(exact["_m"]), "left")
    return joined.select(
        "municipio", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("empresas")
    )


def approx_top_activities(sites: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent primary activity codes.

    Activity codes form a closed national list (about 1,400 codes), so a
    grouped count with map-side combining is already a fixed-size summary per
    partition; the counts it returns are exact, well within any error bound.
    """
    counts = (
        sites.where(F.col("cnae_fiscal_principal").isNotNull())
        .groupBy(F.col("cnae_fiscal_principal").alias("codigo"))
        .agg(F.count(F.lit(1)).cast("double").alias("estimativa"))
    )
    return counts.orderBy(F.col("estimativa").desc(), F.col("codigo").asc()).limit(top)
