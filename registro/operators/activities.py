"""Activity codes of sites read as numbers: the per-site code list, keyword
sectors (accent- and case-insensitive) and code co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions.text import fold_accents, normalise_literal
from registro.schemas import KEY


def code_rows(sites: DataFrame, by: list[str] = KEY) -> DataFrame:
    """(``by``, codigo, primario) for every code token of every row.  Secondary
    tokens are trimmed and must be plain digits; '0111301' reads as 111301."""
    secondary = F.transform(
        F.split(F.col("cnae_fiscal_secundaria"), ","),
        lambda t: F.struct(
            F.when(F.trim(t).rlike("^[0-9]+$"), F.trim(t).try_cast("bigint")).alias("codigo"),
            F.lit(False).alias("primario"),
        ),
    )
    primary = F.array(F.struct(F.col("cnae_fiscal_principal").alias("codigo"), F.lit(True).alias("primario")))
    every = F.concat(primary, F.coalesce(secondary, F.array().cast("array<struct<codigo:bigint,primario:boolean>>")))
    return (
        sites.select(*by, F.explode(every).alias("t"))
        .where(F.col("t.codigo").isNotNull())
        .select(*by, F.col("t.codigo").alias("codigo"), F.col("t.primario").alias("primario"))
    )


def site_codes(sites: DataFrame) -> DataFrame:
    """One row per distinct (KEY, codigo); ``principal`` when the code is the
    primary code on some row of the KEY."""
    return code_rows(sites).groupBy(*KEY, "codigo").agg(F.max("primario").alias("principal"))


def explode_activity_codes(sites: DataFrame, cnae: DataFrame) -> DataFrame:
    known = cnae.select(F.col("codigo").alias("_known")).distinct()
    codes = site_codes(sites)
    return codes.join(known, codes["codigo"] == known["_known"], "left").select(
        *KEY, "codigo", "principal", F.col("_known").isNotNull().alias("conhecido")
    )


def sector_keyword_sites(sites: DataFrame, cnae: DataFrame, keywords: list[str] = ["fabrica"]) -> DataFrame:
    terms = [normalise_literal(k) for k in keywords]
    folded = F.lower(fold_accents(F.col("descricao")))
    cond = None
    for t in terms:
        c = folded.contains(t)
        cond = c if cond is None else cond | c
    sector = cnae.where(cond).select(F.col("codigo").alias("_code")).distinct()
    codes = code_rows(sites).select(*KEY, "codigo")
    return codes.join(sector, codes["codigo"] == sector["_code"], "left_semi").select(*KEY).distinct()


def activity_cooccurrence_pairs(sites: DataFrame, minimo: int = 5) -> DataFrame:
    """Support of every pair of codes held together by some site.

    Pairs are generated inside each site's own sorted code list, so the work
    per site is bounded by the length of its list; pair counts are partially
    aggregated before the shuffle.
    """
    codes = site_codes(sites).groupBy(*KEY).agg(F.array_sort(F.collect_list("codigo")).alias("c"))
    pairs = codes.select(
        F.explode(
            F.flatten(
                F.transform(
                    "c",
                    lambda x, i: F.transform(
                        F.slice(F.col("c"), i + 2, F.greatest(F.size("c") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("codigo_a"), y.alias("codigo_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.codigo_a").alias("codigo_a"), F.col("p.codigo_b").alias("codigo_b"))
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= minimo)
    )


# Reference SQL (DuckDB dialect) over the stage tables registered as views.
TOKENS_SQL = """
WITH t AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnae_fiscal_principal AS codigo, true AS primario
    FROM estabelecimento WHERE cnae_fiscal_principal IS NOT NULL
    UNION ALL
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, TRY_CAST(trim(tok) AS BIGINT), false
    FROM (SELECT *, unnest(string_split(cnae_fiscal_secundaria, ',')) AS tok FROM estabelecimento)
    WHERE regexp_matches(trim(tok), '^[0-9]+$') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
), c AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, codigo, bool_or(primario) AS principal FROM t GROUP BY 1, 2, 3, 4
)
"""

EXPLODE_ACTIVITY_CODES_SQL = TOKENS_SQL + """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, codigo, principal, codigo IN (SELECT codigo FROM cnae) AS conhecido FROM c
"""

ACTIVITY_COOCCURRENCE_PAIRS_SQL = TOKENS_SQL + """
SELECT a.codigo AS codigo_a, b.codigo AS codigo_b, count(*) AS sites
FROM c a JOIN c b USING (cnpj_basico, cnpj_ordem, cnpj_dv)
WHERE a.codigo < b.codigo GROUP BY 1, 2 HAVING count(*) >= 5
"""

SECTOR_KEYWORD_SITES_SQL = TOKENS_SQL + """
SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv FROM c
WHERE codigo IN (SELECT codigo FROM cnae WHERE contains(lower(strip_accents(descricao)), 'fabrica'))
"""
