"""Site analytics over the stage site table (estabelecimento).

A site is identified by KEY, and a KEY may occur on several rows (re-delivered
copies or conflicting versions).  Most measures here therefore count
*distinct KEYs*.  The usual plan is: one aggregation by KEY that folds the
KEY's rows into flags and small sets (at most as many entries as the KEY has
rows), then explode and count.  That reads the table once, shuffles by KEY
(which no root, state or municipality can skew) and then by a small group
key after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.functions.text import zero_pad
from registro.functions.dates import is_eight_digit, is_real_day, to_day, year, year_month
from registro.schemas import KEY

ACTIVE = 2
CLOSED = 8


def _flag(cond: Column) -> Column:
    """Aggregate: some row satisfies ``cond`` (NULL counts as no)."""
    return F.max(F.coalesce(cond, F.lit(False)))


def key_status(sites: DataFrame, *extra: Column) -> DataFrame:
    """One row per KEY: ``ativo`` (some row active and none closed),
    ``fechado`` (some row closed), plus any ``extra`` aggregates."""
    has_active = _flag(F.col("situacao_cadastral") == ACTIVE)
    has_closed = _flag(F.col("situacao_cadastral") == CLOSED)
    return sites.groupBy(*KEY).agg(
        (has_active & ~has_closed).alias("ativo"),
        has_closed.alias("fechado"),
        *extra,
    )


def _set_of(col: Column, name: str, when: Column | None = None) -> Column:
    value = col if when is None else F.when(when, col)
    return F.collect_set(value).alias(name)


def division(code: Column) -> Column:
    """Activity division: first two characters of the code written as 7
    digits, zero-padded (NULL for a NULL code)."""
    return F.substring(zero_pad(code, 7), 1, 2)


def active_stock_by_municipio(sites: DataFrame, municipio: DataFrame) -> DataFrame:
    per_key = key_status(sites, _set_of(F.col("municipio"), "municipios"))
    counts = (
        per_key.where("ativo")
        .select(F.explode("municipios").alias("municipio"))
        .groupBy("municipio")
        .agg(F.count(F.lit(1)).alias("ativos"))
    )
    names = municipio.select(F.col("codigo").alias("municipio"), "descricao")
    return counts.join(names, "municipio", "left").select("municipio", "descricao", "ativos")


def activity_ranking_by_uf(sites: DataFrame, top: int = 10) -> DataFrame:
    per_key = key_status(
        sites,
        _set_of(
            F.struct("uf", "cnae_fiscal_principal"),
            "pares",
            F.col("uf").isNotNull() & F.col("cnae_fiscal_principal").isNotNull(),
        ),
    )
    counts = (
        per_key.where("ativo")
        .select(F.explode("pares").alias("p"))
        .groupBy(F.col("p.uf").alias("uf"), F.col("p.cnae_fiscal_principal").alias("cnae_fiscal_principal"))
        .agg(F.count(F.lit(1)).alias("sites"))
    )
    # One window partition per state over already aggregated (state, code)
    # cells: at most as many rows as there are activity codes.
    rank = F.rank().over(Window.partitionBy("uf").orderBy(F.col("sites").desc()))
    return (
        counts.withColumn("posicao", rank.cast("int"))
        .where(F.col("posicao") <= top)
        .select("uf", "cnae_fiscal_principal", "sites", "posicao")
    )


def sector_share_by_uf(sites: DataFrame) -> DataFrame:
    has_uf = F.col("uf").isNotNull()
    per_key = key_status(
        sites,
        _set_of(F.struct(F.col("uf"), division(F.col("cnae_fiscal_principal")).alias("divisao")), "cells", has_uf),
        _set_of(F.col("uf"), "ufs"),
    ).where("ativo")
    cells = (
        per_key.select(F.explode("cells").alias("c"))
        .groupBy(F.col("c.uf").alias("uf"), F.col("c.divisao").alias("divisao"))
        .agg(F.count(F.lit(1)).alias("sites"))
    )
    totals = (
        per_key.select(F.explode("ufs").alias("uf")).groupBy("uf").agg(F.count(F.lit(1)).alias("_total"))
    )
    return cells.join(totals, "uf").select(
        "uf", "divisao", "sites", (F.col("sites") / F.col("_total")).alias("parcela")
    )


def branch_network_by_uf(sites: DataFrame) -> DataFrame:
    per_key = key_status(sites)
    per_root = per_key.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count(F.when(F.col("ativo"), True)).alias("ativos"),
    ).where(F.col("sites") >= 2)
    states = (
        sites.where(F.col("uf").isNotNull())
        .select("cnpj_basico", "uf")
        .distinct()
        .groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("estados"))
    )
    return per_root.join(states, "cnpj_basico", "left").select(
        "cnpj_basico", "sites", F.coalesce("estados", F.lit(0)).alias("estados"), "ativos"
    )


def cohort_survival_by_year(sites: DataFrame) -> DataFrame:
    start = F.col("dt_inicio_atividade")
    per_key = key_status(
        sites,
        _set_of(F.struct(year(start).alias("ano"), F.col("uf")), "cohorts", is_eight_digit(start)),
    )
    grouped = (
        per_key.select(F.explode("cohorts").alias("c"), "ativo", "fechado")
        .groupBy(F.col("c.ano").alias("ano"), F.col("c.uf").alias("uf"))
        .agg(
            F.count(F.lit(1)).alias("abertos"),
            F.count(F.when(F.col("ativo"), True)).alias("ativos"),
            F.count(F.when(F.col("fechado"), True)).alias("fechados"),
        )
    )
    return grouped.select(
        "ano", "uf", "abertos", "ativos", "fechados", (F.col("fechados") / F.col("abertos")).alias("taxa_fechamento")
    )


def _distinct_keys_by(rows: DataFrame, groups: list[Column], measure: str) -> DataFrame:
    """Count distinct KEYs per group: a distinct over (group, KEY) followed by
    a count, both partially aggregated before their shuffles."""
    distinct = rows.select(*groups, *KEY).distinct()
    group_names = distinct.columns[: len(groups)]
    return distinct.groupBy(*group_names).agg(F.count(F.lit(1)).alias(measure))


def openings_by_month_uf(sites: DataFrame) -> DataFrame:
    start = F.col("dt_inicio_atividade")
    rows = sites.where(is_eight_digit(start))
    return _distinct_keys_by(rows, [year_month(start).alias("ano_mes"), F.col("uf")], "aberturas")


def closures_by_month_uf(sites: DataFrame) -> DataFrame:
    when = F.col("dt_situacao_cadastral")
    rows = sites.where((F.col("situacao_cadastral") == CLOSED) & is_eight_digit(when))
    return _distinct_keys_by(rows, [year_month(when).alias("ano_mes"), F.col("uf")], "fechamentos")


def net_openings_monthly(sites: DataFrame) -> DataFrame:
    start, when = F.col("dt_inicio_atividade"), F.col("dt_situacao_cadastral")
    openings = _distinct_keys_by(sites.where(is_eight_digit(start)), [year_month(start).alias("ano_mes")], "aberturas")
    closures = _distinct_keys_by(
        sites.where((F.col("situacao_cadastral") == CLOSED) & is_eight_digit(when)),
        [year_month(when).alias("ano_mes")],
        "fechamentos",
    )
    months = openings.join(closures, "ano_mes", "full").select(
        "ano_mes",
        F.coalesce("aberturas", F.lit(0)).alias("aberturas"),
        F.coalesce("fechamentos", F.lit(0)).alias("fechamentos"),
    )
    # The running total runs over months, a few thousand rows at most.
    running = Window.orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saldo = F.col("aberturas") - F.col("fechamentos")
    return months.select(
        "ano_mes", "aberturas", "fechamentos", saldo.alias("saldo"), F.sum(saldo).over(running).alias("acumulado")
    )


def yoy_openings_by_uf(sites: DataFrame) -> DataFrame:
    start = F.col("dt_inicio_atividade")
    yearly = _distinct_keys_by(sites.where(is_eight_digit(start)), [F.col("uf"), year(start).alias("ano")], "aberturas")
    previous = yearly.select(
        F.col("uf").alias("_uf"),
        (F.col("ano").cast("int") + 1).cast("string").alias("_ano"),
        F.col("aberturas").alias("anterior"),
    )
    joined = yearly.join(
        previous, yearly["uf"].eqNullSafe(previous["_uf"]) & (yearly["ano"] == previous["_ano"]), "left"
    )
    return joined.select(
        "uf",
        "ano",
        "aberturas",
        "anterior",
        ((F.col("aberturas") - F.col("anterior")) / F.col("anterior")).alias("variacao"),
    )


def sites_abroad_by_country(sites: DataFrame, pais: DataFrame) -> DataFrame:
    rows = sites.where(F.col("pais").isNotNull())
    keys = _distinct_keys_by(rows, [F.col("pais")], "sites")
    cities = (
        rows.where(F.col("nome_cidade_exterior").isNotNull())
        .select("pais", "nome_cidade_exterior")
        .distinct()
        .groupBy("pais")
        .agg(F.count(F.lit(1)).alias("cidades"))
    )
    names = pais.select(F.col("codigo").alias("pais"), "descricao")
    return (
        keys.join(cities, "pais", "left")
        .join(names, "pais", "left")
        .select("pais", "descricao", "sites", F.coalesce("cidades", F.lit(0)).alias("cidades"))
    )


def sites_per_root(sites: DataFrame) -> DataFrame:
    """Distinct KEYs per company root (pre-aggregated, so a chain with many
    sites is one row after the first map-side step)."""
    return sites.select(*KEY).distinct().groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("sites"))


def sites_per_company_distribution(empresa: DataFrame, sites: DataFrame) -> DataFrame:
    per_root = sites_per_root(sites)
    without = empresa.select("cnpj_basico").distinct().join(per_root, "cnpj_basico", "left_anti")
    ks = per_root.select("sites").unionByName(without.select(F.lit(0).cast("bigint").alias("sites")))
    return ks.groupBy("sites").agg(F.count(F.lit(1)).alias("empresas"))


def largest_companies_by_sites(empresa: DataFrame, sites: DataFrame, top: int = 100) -> DataFrame:
    # Top-k: each partition keeps its best ``top`` rows before the merge.
    best = sites_per_root(sites).orderBy(F.col("sites").desc(), F.col("cnpj_basico").asc()).limit(top)
    names = empresa.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    ranked = best.join(names, "cnpj_basico", "left")
    order = Window.orderBy(F.col("sites").desc(), F.col("cnpj_basico").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("posicao"), "cnpj_basico", "sites", "razao_social"
    ).orderBy("posicao")


def chain_expansion_by_year(sites: DataFrame, empresa: DataFrame, minimo: int = 50) -> DataFrame:
    start = F.col("dt_inicio_atividade")
    chains = sites_per_root(sites).where(F.col("sites") >= minimo).select("cnpj_basico")
    yearly = _distinct_keys_by(
        sites.where(is_eight_digit(start)), [F.col("cnpj_basico").alias("root"), year(start).alias("ano")], "novos"
    ).withColumnRenamed("root", "cnpj_basico")
    names = empresa.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    return (
        yearly.join(chains, "cnpj_basico", "left_semi")
        .join(names, "cnpj_basico", "left")
        .select("cnpj_basico", "ano", "novos", "razao_social")
    )


def openings_by_legal_form_year(sites: DataFrame, empresa: DataFrame, natureza_juridica: DataFrame) -> DataFrame:
    start = F.col("dt_inicio_atividade")
    # Pre-aggregate to (root, year) so a chain's sites are one row per year
    # before the join with the company table.
    per_root_year = _distinct_keys_by(
        sites.where(is_eight_digit(start)), [F.col("cnpj_basico").alias("root"), year(start).alias("ano")], "n"
    ).withColumnRenamed("root", "cnpj_basico")
    forms = empresa.select("cnpj_basico", "natureza_juridica").distinct()
    grouped = (
        per_root_year.join(forms, "cnpj_basico")
        .groupBy("ano", "natureza_juridica")
        .agg(F.sum("n").alias("aberturas"))
    )
    names = natureza_juridica.groupBy(F.col("codigo").alias("natureza_juridica")).agg(
        F.min("descricao").alias("descricao")
    )
    return grouped.join(names, "natureza_juridica", "left").select("ano", "natureza_juridica", "descricao", "aberturas")


def site_lives(sites: DataFrame) -> DataFrame:
    """One row per KEY: ``fechado`` (some row closed), the last real day of its closed
    rows, the first real day it started on, and its smallest primary activity code."""
    closed_at = F.when(
        (F.col("situacao_cadastral") == CLOSED) & is_real_day(F.col("dt_situacao_cadastral")),
        F.col("dt_situacao_cadastral"),
    )
    started_at = F.when(is_real_day(F.col("dt_inicio_atividade")), F.col("dt_inicio_atividade"))
    return sites.groupBy(*KEY).agg(
        _flag(F.col("situacao_cadastral") == CLOSED).alias("fechado"),
        F.max(closed_at).alias("fim"),
        F.min(started_at).alias("inicio"),
        F.min("cnae_fiscal_principal").alias("codigo"),
    )


def time_to_closure_by_division(sites: DataFrame) -> DataFrame:
    durations = site_lives(sites).where("fechado").select(
        division(F.col("codigo")).alias("divisao"),
        F.datediff(to_day(F.col("fim")), to_day(F.col("inicio"))).alias("dias"),
    ).where(F.col("dias") >= 0)
    return exact_median_and_mean(durations, "divisao", "dias")


def exact_median_and_mean(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median and mean of an integer column per group without gathering
    a group's values in one task: values are first counted per (group, value)
    and the middle positions are found on that histogram."""
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(group)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        group,
        value,
        "_n",
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(by_group).alias("_total"),
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    return hist.groupBy(group).agg(
        F.first("_total").alias("sites"),
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value)))) / 2.0)
        .alias("mediana"),
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("media"),
    )


def mei_sites_by_activity(sites: DataFrame, simples_mei: DataFrame, cnae: DataFrame) -> DataFrame:
    mei_roots = (
        simples_mei.where((F.col("opcao_mei") == "S") & ~F.col("opcao_simples").eqNullSafe("S"))
        .select("cnpj_basico")
        .distinct()
    )
    per_key = key_status(sites, _set_of(F.col("cnae_fiscal_principal"), "codigos")).where("ativo")
    # (root, code) cells first, so a root with many sites is a few rows when
    # it meets the regime table.
    cells = (
        per_key.select("cnpj_basico", F.explode("codigos").alias("cnae_fiscal_principal"))
        .groupBy("cnpj_basico", "cnae_fiscal_principal")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        cells.join(mei_roots, "cnpj_basico", "left_semi")
        .groupBy("cnae_fiscal_principal")
        .agg(F.sum("n").alias("sites"))
    )
    names = cnae.groupBy(F.col("codigo").alias("cnae_fiscal_principal")).agg(F.min("descricao").alias("descricao"))
    return counts.join(names, "cnae_fiscal_principal", "left").select("cnae_fiscal_principal", "descricao", "sites")


def email_of(raw: Column) -> Column:
    return F.lower(F.trim(raw))


def contact_email_domains(sites: DataFrame) -> DataFrame:
    email = email_of(F.col("correio_eletronico"))
    domain = F.substring_index(email, "@", -1)
    rows = sites.where(email.contains("@") & (F.length(domain) > 0)).select(domain.alias("dominio"), *KEY)
    per_site = _distinct_keys_by(rows, [F.col("dominio")], "sites")
    per_company = (
        rows.select("dominio", "cnpj_basico").distinct().groupBy("dominio").agg(F.count(F.lit(1)).alias("empresas"))
    )
    return per_site.join(per_company, "dominio").select("dominio", "sites", "empresas")


def closure_reasons_by_year(sites: DataFrame) -> DataFrame:
    """Closed sites per year of closure and reason code (distinct KEYs)."""
    when = F.col("dt_situacao_cadastral")
    rows = sites.where((F.col("situacao_cadastral") == CLOSED) & is_eight_digit(when))
    return _distinct_keys_by(
        rows, [year(when).alias("ano"), F.col("motivo_situacao_cadastral")], "fechamentos"
    )


def special_status_by_year(sites: DataFrame) -> DataFrame:
    """Sites and companies under a special status (such as bankruptcy) per
    status text and year it began (NULL when the date is not 8 digits)."""
    when = F.col("dt_situacao_especial")
    rows = sites.where(F.length(F.trim(F.col("situacao_especial"))) > 0).select(
        F.trim(F.col("situacao_especial")).alias("situacao_especial"),
        F.when(is_eight_digit(when), year(when)).alias("ano"),
        *KEY,
    )
    per_site = _distinct_keys_by(rows, [F.col("situacao_especial"), F.col("ano")], "sites")
    per_company = (
        rows.select("situacao_especial", "ano", "cnpj_basico")
        .distinct()
        .groupBy("situacao_especial", "ano")
        .agg(F.count(F.lit(1)).alias("empresas"))
    )
    cond = (per_site["situacao_especial"] == per_company["situacao_especial"]) & per_site["ano"].eqNullSafe(
        per_company["ano"]
    )
    return per_site.join(per_company, cond).select(
        per_site["situacao_especial"], per_site["ano"], "sites", "empresas"
    )


def regime_share_by_uf(sites: DataFrame, simples_mei: DataFrame) -> DataFrame:
    """Active sites per state and the share under each tax regime of their
    company ('simples' first, then 'mei', by any regime row of the root)."""
    per_key = key_status(sites, _set_of(F.col("uf"), "ufs", F.col("uf").isNotNull())).where("ativo")
    # (root, state) cells first, so a chain is a few rows when it meets the
    # regime flags of its root.
    cells = (
        per_key.select("cnpj_basico", F.explode("ufs").alias("uf"))
        .groupBy("cnpj_basico", "uf")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = simples_mei.groupBy("cnpj_basico").agg(
        _flag(F.col("opcao_simples") == "S").alias("s"), _flag(F.col("opcao_mei") == "S").alias("m")
    )
    labelled = cells.join(flags, "cnpj_basico", "left").select(
        "uf", "n", F.when(F.col("s"), "simples").when(F.col("m"), "mei").alias("regime")
    )
    grouped = labelled.groupBy("uf").agg(
        F.sum("n").alias("ativos"),
        F.sum(F.when(F.col("regime") == "simples", F.col("n")).otherwise(0)).alias("simples"),
        F.sum(F.when(F.col("regime") == "mei", F.col("n")).otherwise(0)).alias("mei"),
    )
    return grouped.select(
        "uf",
        "ativos",
        "simples",
        "mei",
        (F.col("simples") / F.col("ativos")).alias("parcela_simples"),
        (F.col("mei") / F.col("ativos")).alias("parcela_mei"),
    )


# Reference SQL (DuckDB dialect) over the stage tables registered as views.
_K = "(e.cnpj_basico || '/' || e.cnpj_ordem || '/' || e.cnpj_dv)"
_STATUS_CTE = """
WITH k AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
           coalesce(bool_or(situacao_cadastral = 2), false)
               AND NOT coalesce(bool_or(situacao_cadastral = 8), false) AS ativo,
           coalesce(bool_or(situacao_cadastral = 8), false) AS fechado
    FROM estabelecimento GROUP BY 1, 2, 3
), e AS (
    SELECT s.*, k.ativo, k.fechado FROM estabelecimento s JOIN k USING (cnpj_basico, cnpj_ordem, cnpj_dv)
)
"""
_EIGHT = "BETWEEN 10000101 AND 99991231"
DIVISION_SQL = (
    "substr(CASE WHEN length(CAST({c} AS VARCHAR)) >= 7 THEN CAST({c} AS VARCHAR) "
    "ELSE lpad(CAST({c} AS VARCHAR), 7, '0') END, 1, 2)"
)
_REAL_DAY_SQL = """(({c}) BETWEEN 10000101 AND 99991231
    AND (({c}) // 100) % 100 BETWEEN 1 AND 12
    AND ({c}) % 100 BETWEEN 1 AND
        CASE WHEN (({c}) // 100) % 100 BETWEEN 1 AND 12
             THEN day(last_day(make_date(CAST(({c}) // 10000 AS INTEGER), CAST((({c}) // 100) % 100 AS INTEGER), 1)))
             ELSE 0 END)"""
_DAY_SQL = (
    "CASE WHEN {real} THEN make_date(CAST(({c}) // 10000 AS INTEGER), "
    "CAST((({c}) // 100) % 100 AS INTEGER), CAST(({c}) % 100 AS INTEGER)) END"
)


def real_day_sql(c: str) -> str:
    return _REAL_DAY_SQL.format(c=c)


def day_sql(c: str) -> str:
    return _DAY_SQL.format(c=c, real=real_day_sql(c))


ACTIVE_STOCK_BY_MUNICIPIO_SQL = _STATUS_CTE + f"""
SELECT e.municipio, m.descricao, count(DISTINCT {_K}) AS ativos
FROM e LEFT JOIN municipio m ON m.codigo = e.municipio
WHERE e.ativo AND e.municipio IS NOT NULL
GROUP BY 1, 2
"""

ACTIVITY_RANKING_BY_UF_SQL = _STATUS_CTE + f"""
, c AS (
    SELECT e.uf, e.cnae_fiscal_principal, count(DISTINCT {_K}) AS sites
    FROM e WHERE e.ativo AND e.uf IS NOT NULL AND e.cnae_fiscal_principal IS NOT NULL
    GROUP BY 1, 2
)
SELECT uf, cnae_fiscal_principal, sites,
       CAST(rank() OVER (PARTITION BY uf ORDER BY sites DESC) AS INTEGER) AS posicao
FROM c QUALIFY posicao <= 10
"""

SECTOR_SHARE_BY_UF_SQL = _STATUS_CTE + f"""
, c AS (
    SELECT e.uf, {DIVISION_SQL.format(c='e.cnae_fiscal_principal')} AS divisao, count(DISTINCT {_K}) AS sites
    FROM e WHERE e.ativo AND e.uf IS NOT NULL GROUP BY 1, 2
), t AS (
    SELECT e.uf, count(DISTINCT {_K}) AS total FROM e WHERE e.ativo AND e.uf IS NOT NULL GROUP BY 1
)
SELECT c.uf, c.divisao, c.sites, c.sites / t.total AS parcela FROM c JOIN t USING (uf)
"""

BRANCH_NETWORK_BY_UF_SQL = _STATUS_CTE + f"""
SELECT e.cnpj_basico, count(DISTINCT {_K}) AS sites, count(DISTINCT e.uf) AS estados,
       count(DISTINCT CASE WHEN e.ativo THEN {_K} END) AS ativos
FROM e GROUP BY 1 HAVING count(DISTINCT {_K}) >= 2
"""

COHORT_SURVIVAL_BY_YEAR_SQL = _STATUS_CTE + f"""
SELECT substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 4) AS ano, e.uf,
       count(DISTINCT {_K}) AS abertos,
       count(DISTINCT CASE WHEN e.ativo THEN {_K} END) AS ativos,
       count(DISTINCT CASE WHEN e.fechado THEN {_K} END) AS fechados,
       count(DISTINCT CASE WHEN e.fechado THEN {_K} END) / count(DISTINCT {_K}) AS taxa_fechamento
FROM e WHERE e.dt_inicio_atividade {_EIGHT}
GROUP BY 1, 2
"""

OPENINGS_BY_MONTH_UF_SQL = f"""
SELECT substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 6) AS ano_mes, e.uf, count(DISTINCT {_K}) AS aberturas
FROM estabelecimento e WHERE e.dt_inicio_atividade {_EIGHT} GROUP BY 1, 2
"""

CLOSURES_BY_MONTH_UF_SQL = f"""
SELECT substr(CAST(e.dt_situacao_cadastral AS VARCHAR), 1, 6) AS ano_mes, e.uf, count(DISTINCT {_K}) AS fechamentos
FROM estabelecimento e WHERE e.situacao_cadastral = 8 AND e.dt_situacao_cadastral {_EIGHT} GROUP BY 1, 2
"""

NET_OPENINGS_MONTHLY_SQL = f"""
WITH a AS (
    SELECT substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 6) AS ano_mes, count(DISTINCT {_K}) AS n
    FROM estabelecimento e WHERE e.dt_inicio_atividade {_EIGHT} GROUP BY 1
), f AS (
    SELECT substr(CAST(e.dt_situacao_cadastral AS VARCHAR), 1, 6) AS ano_mes, count(DISTINCT {_K}) AS n
    FROM estabelecimento e WHERE e.situacao_cadastral = 8 AND e.dt_situacao_cadastral {_EIGHT} GROUP BY 1
), m AS (
    SELECT coalesce(a.ano_mes, f.ano_mes) AS ano_mes, coalesce(a.n, 0) AS aberturas, coalesce(f.n, 0) AS fechamentos
    FROM a FULL JOIN f ON a.ano_mes = f.ano_mes
)
SELECT ano_mes, aberturas, fechamentos, aberturas - fechamentos AS saldo,
       CAST(sum(aberturas - fechamentos) OVER (ORDER BY ano_mes) AS BIGINT) AS acumulado
FROM m
"""

YOY_OPENINGS_BY_UF_SQL = f"""
WITH y AS (
    SELECT e.uf, substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 4) AS ano, count(DISTINCT {_K}) AS aberturas
    FROM estabelecimento e WHERE e.dt_inicio_atividade {_EIGHT} GROUP BY 1, 2
)
SELECT y.uf, y.ano, y.aberturas, p.aberturas AS anterior, (y.aberturas - p.aberturas) / p.aberturas AS variacao
FROM y LEFT JOIN y p ON p.uf IS NOT DISTINCT FROM y.uf AND CAST(p.ano AS INTEGER) = CAST(y.ano AS INTEGER) - 1
"""

SITES_ABROAD_BY_COUNTRY_SQL = f"""
SELECT e.pais, p.descricao, count(DISTINCT {_K}) AS sites, count(DISTINCT e.nome_cidade_exterior) AS cidades
FROM estabelecimento e LEFT JOIN pais p ON p.codigo = e.pais
WHERE e.pais IS NOT NULL GROUP BY 1, 2
"""

SITES_PER_COMPANY_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT cnpj_basico FROM empresa UNION SELECT cnpj_basico FROM estabelecimento),
s AS (SELECT e.cnpj_basico, count(DISTINCT {_K}) AS k FROM estabelecimento e GROUP BY 1)
SELECT coalesce(s.k, 0) AS sites, count(*) AS empresas FROM r LEFT JOIN s USING (cnpj_basico) GROUP BY 1
"""

LARGEST_COMPANIES_BY_SITES_SQL = f"""
WITH s AS (SELECT e.cnpj_basico, count(DISTINCT {_K}) AS sites FROM estabelecimento e GROUP BY 1),
n AS (SELECT cnpj_basico, min(razao_social) AS razao_social FROM empresa GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sites DESC, cnpj_basico) AS INTEGER) AS posicao, s.cnpj_basico, s.sites, n.razao_social
FROM s LEFT JOIN n USING (cnpj_basico)
ORDER BY sites DESC, cnpj_basico LIMIT 100
"""

CHAIN_EXPANSION_BY_YEAR_SQL = f"""
WITH s AS (SELECT e.cnpj_basico FROM estabelecimento e GROUP BY 1 HAVING count(DISTINCT {_K}) >= 50),
n AS (SELECT cnpj_basico, min(razao_social) AS razao_social FROM empresa GROUP BY 1)
SELECT e.cnpj_basico, substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 4) AS ano, count(DISTINCT {_K}) AS novos,
       any_value(n.razao_social) AS razao_social
FROM estabelecimento e JOIN s USING (cnpj_basico) LEFT JOIN n USING (cnpj_basico)
WHERE e.dt_inicio_atividade {_EIGHT}
GROUP BY 1, 2
"""

OPENINGS_BY_LEGAL_FORM_YEAR_SQL = f"""
WITH f AS (SELECT DISTINCT cnpj_basico, natureza_juridica FROM empresa),
d AS (SELECT codigo, min(descricao) AS descricao FROM natureza_juridica GROUP BY 1)
SELECT substr(CAST(e.dt_inicio_atividade AS VARCHAR), 1, 4) AS ano, f.natureza_juridica, d.descricao,
       count(DISTINCT {_K}) AS aberturas
FROM estabelecimento e JOIN f USING (cnpj_basico) LEFT JOIN d ON d.codigo = f.natureza_juridica
WHERE e.dt_inicio_atividade {_EIGHT}
GROUP BY 1, 2, 3
"""

TIME_TO_CLOSURE_BY_DIVISION_SQL = f"""
WITH k AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
           max(CASE WHEN situacao_cadastral = 8 AND {real_day_sql('dt_situacao_cadastral')} THEN dt_situacao_cadastral END) AS fim,
           min(CASE WHEN {real_day_sql('dt_inicio_atividade')} THEN dt_inicio_atividade END) AS inicio,
           min(cnae_fiscal_principal) AS codigo
    FROM estabelecimento GROUP BY 1, 2, 3
    HAVING bool_or(situacao_cadastral = 8)
), d AS (
    SELECT {DIVISION_SQL.format(c='codigo')} AS divisao,
           date_diff('day', {day_sql('inicio')}, {day_sql('fim')}) AS dias
    FROM k
)
SELECT divisao, count(*) AS sites, CAST(median(dias) AS DOUBLE) AS mediana, avg(dias) AS media
FROM d WHERE dias >= 0 GROUP BY 1
"""

MEI_SITES_BY_ACTIVITY_SQL = _STATUS_CTE + f"""
, mei AS (SELECT DISTINCT cnpj_basico FROM simples_mei WHERE opcao_mei = 'S' AND opcao_simples IS DISTINCT FROM 'S'),
d AS (SELECT codigo, min(descricao) AS descricao FROM cnae GROUP BY 1)
SELECT e.cnae_fiscal_principal, d.descricao, count(DISTINCT {_K}) AS sites
FROM e LEFT JOIN d ON d.codigo = e.cnae_fiscal_principal
WHERE e.ativo AND e.cnae_fiscal_principal IS NOT NULL AND e.cnpj_basico IN (SELECT cnpj_basico FROM mei)
GROUP BY 1, 2
"""

CONTACT_EMAIL_DOMAINS_SQL = f"""
WITH m AS (
    SELECT e.*, lower(trim(e.correio_eletronico)) AS email FROM estabelecimento e
), d AS (
    SELECT m.*, split_part(email, '@', -1) AS dominio FROM m WHERE contains(email, '@')
)
SELECT dominio, count(DISTINCT (d.cnpj_basico || '/' || d.cnpj_ordem || '/' || d.cnpj_dv)) AS sites,
       count(DISTINCT d.cnpj_basico) AS empresas
FROM d WHERE length(dominio) > 0 GROUP BY 1
"""

CLOSURE_REASONS_BY_YEAR_SQL = f"""
SELECT substr(CAST(e.dt_situacao_cadastral AS VARCHAR), 1, 4) AS ano, e.motivo_situacao_cadastral,
       count(DISTINCT {_K}) AS fechamentos
FROM estabelecimento e WHERE e.situacao_cadastral = 8 AND e.dt_situacao_cadastral {_EIGHT} GROUP BY 1, 2
"""

SPECIAL_STATUS_BY_YEAR_SQL = f"""
SELECT trim(e.situacao_especial) AS situacao_especial,
       CASE WHEN e.dt_situacao_especial {_EIGHT} THEN substr(CAST(e.dt_situacao_especial AS VARCHAR), 1, 4) END AS ano,
       count(DISTINCT {_K}) AS sites, count(DISTINCT e.cnpj_basico) AS empresas
FROM estabelecimento e WHERE length(trim(e.situacao_especial)) > 0 GROUP BY 1, 2
"""

REGIME_SHARE_BY_UF_SQL = _STATUS_CTE + f"""
, f AS (
    SELECT cnpj_basico, coalesce(bool_or(opcao_simples = 'S'), false) AS s, coalesce(bool_or(opcao_mei = 'S'), false) AS m
    FROM simples_mei GROUP BY 1
), a AS (
    SELECT DISTINCT e.uf, e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv FROM e WHERE e.ativo AND e.uf IS NOT NULL
), l AS (
    SELECT a.uf, CASE WHEN f.s THEN 'simples' WHEN f.m THEN 'mei' END AS regime FROM a LEFT JOIN f USING (cnpj_basico)
)
SELECT uf, count(*) AS ativos, count(*) FILTER (WHERE regime = 'simples') AS simples,
       count(*) FILTER (WHERE regime = 'mei') AS mei,
       count(*) FILTER (WHERE regime = 'simples') / count(*) AS parcela_simples,
       count(*) FILTER (WHERE regime = 'mei') / count(*) AS parcela_mei
FROM l GROUP BY 1
"""
