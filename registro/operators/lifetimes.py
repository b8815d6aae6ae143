"""How long sites live, and which contacts have many companies that start together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registro.functions.dates import is_real_day, to_day
from registro.functions.text import SPACE_RUN
from registro.operators.sites import DIVISION_SQL, day_sql, division, real_day_sql, site_lives

DAYS_A_YEAR = 365


def site_survival_curves(sites: DataFrame, corte: int = 20210831) -> DataFrame:
    """The share of sites that reach each year of age, per activity division.

    A site that is still open says only that it has lived until ``corte``.  Each closure
    therefore counts against the sites that were observed at that age (the product-limit
    estimate).  Sites are counted per division and day of age first, so a division costs
    as many rows as it has ages, however many sites it has."""
    closed = F.col("fechado") & (F.col("fim") <= corte)
    still_open = ~F.col("fechado") | (F.col("fim") > corte)
    last_seen = F.when(closed, to_day(F.col("fim"))).when(still_open, to_day(F.lit(corte)))
    ages = site_lives(sites).select(
        division(F.col("codigo")).alias("divisao"),
        closed.alias("_closed"),
        F.datediff(last_seen, to_day(F.col("inicio"))).alias("_age"),
    )
    by_age = ages.where(F.col("_age") >= 0).groupBy("divisao", "_age").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_closed").alias("_closures")
    )
    group = Window.partitionBy("divisao")
    ordered = group.orderBy("_age")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_age = by_age.withColumn("em_risco", F.sum("_n").over(group) - F.sum("_n").over(so_far) + F.col("_n"))
    by_age = by_age.withColumn("_alive", F.product(1 - F.col("_closures") / F.col("em_risco")).over(so_far))
    by_age = by_age.withColumns({"_age_before": F.lag("_age").over(ordered), "_alive_before": F.lag("_alive").over(ordered)})

    # The whole years after the age before and up to this one.
    first = F.coalesce(F.floor(F.col("_age_before") / DAYS_A_YEAR), F.lit(0)).cast("int") + 1
    last = F.floor(F.col("_age") / DAYS_A_YEAR).cast("int")
    years = by_age.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("anos"))
    on_the_day = F.col("anos") * DAYS_A_YEAR == F.col("_age")
    alive = F.when(on_the_day, F.col("_alive")).otherwise(F.coalesce("_alive_before", F.lit(1.0)))
    return years.select("divisao", "anos", "em_risco", alive.alias("sobrevivencia"))


def registration_bursts(sites: DataFrame, janela: int = 30) -> DataFrame:
    """For each e-mail address that several companies share, the most of them that start
    within ``janela`` days, and the first day of the earliest such period.

    Companies are counted per address and day before days are compared, so an address that
    a large share of all companies use costs one row for each day."""
    day = F.col("dt_inicio_atividade")
    address = F.lower(F.regexp_replace("correio_eletronico", rf"\A{SPACE_RUN}|{SPACE_RUN}\z", ""))
    starts = (
        sites.where(is_real_day(day))
        .select(address.alias("contato"), "cnpj_basico", day.alias("inicio"))
        .where(F.length("contato") > 0)
        .groupBy("contato", "cnpj_basico")
        .agg(F.min("inicio").alias("inicio"))
    )
    by_day = starts.groupBy("contato", "inicio").agg(F.count(F.lit(1)).alias("_n"))
    period = Window.partitionBy("contato").orderBy(F.unix_date(to_day(F.col("inicio")))).rangeBetween(0, janela - 1)
    most = F.max(F.struct(F.col("_together"), (-F.col("inicio")).alias("_earlier")))
    return (
        by_day.withColumn("_together", F.sum("_n").over(period))
        .groupBy("contato")
        .agg(F.sum("_n").alias("total"), most.alias("_most"))
        .where(F.col("total") >= 2)
        .select("contato", "total", F.col("_most._together").alias("empresas"), (-F.col("_most._earlier")).alias("inicio"))
    )


SITE_SURVIVAL_CURVES_SQL = f"""
WITH k AS (
    SELECT max(CASE WHEN situacao_cadastral = 8 AND {real_day_sql('dt_situacao_cadastral')} THEN dt_situacao_cadastral END) AS fim,
           min(CASE WHEN {real_day_sql('dt_inicio_atividade')} THEN dt_inicio_atividade END) AS inicio,
           min(cnae_fiscal_principal) AS codigo, coalesce(bool_or(situacao_cadastral = 8), false) AS fechado
    FROM estabelecimento GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv
), a AS (
    SELECT coalesce({DIVISION_SQL.format(c='codigo')}, 'none') AS divisao, fechado AND fim <= 20210831 AS morto,
           date_diff('day', {day_sql('inicio')}, CASE WHEN fechado AND fim <= 20210831 THEN {day_sql('fim')} ELSE DATE '2021-08-31' END) AS idade
    FROM k WHERE NOT fechado OR fim IS NOT NULL
), h AS (
    SELECT divisao, idade, count(*) AS n, count(*) FILTER (morto) AS c FROM a WHERE idade >= 0 GROUP BY 1, 2
), r AS (
    SELECT *, sum(n) OVER (PARTITION BY divisao ORDER BY idade DESC) AS risco FROM h
), y AS (
    SELECT divisao, unnest(range(1, max(idade) // 365 + 1)) AS anos FROM h GROUP BY 1
)
SELECT nullif(y.divisao, 'none') AS divisao, CAST(anos AS INTEGER) AS anos,
       CAST(sum(n) FILTER (idade >= 365 * anos) AS BIGINT) AS em_risco,
       coalesce(product(1 - c / risco) FILTER (idade <= 365 * anos), 1.0) AS sobrevivencia
FROM y JOIN r ON r.divisao = y.divisao GROUP BY 1, 2
"""

REGISTRATION_BURSTS_SQL = f"""
WITH s AS (
    SELECT regexp_replace(lower(correio_eletronico), '^[\\s\\x{{A0}}]+|[\\s\\x{{A0}}]+$', '', 'g') AS contato,
           cnpj_basico, min(dt_inicio_atividade) AS inicio
    FROM estabelecimento WHERE {real_day_sql('dt_inicio_atividade')} GROUP BY 1, 2
), w AS (
    SELECT contato, inicio, count(*) OVER (
        PARTITION BY contato ORDER BY {day_sql('inicio')} RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAYS FOLLOWING
    ) AS n
    FROM s WHERE length(contato) > 0
), m AS (
    SELECT *, max(n) OVER (PARTITION BY contato) AS most FROM w
)
SELECT contato, count(*) AS total, max(most) AS empresas, min(inicio) FILTER (n = most) AS inicio
FROM m GROUP BY 1 HAVING count(*) >= 2
"""
