"""Data-quality checks on the stage tables: orphans, lookup misses, bad dates,
check digits, head offices, namesakes, repeated keys and regime records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions.cnpj import expected_check_digits
from registro.functions.dates import is_real_day
from registro.schemas import ESTABELECIMENTO, KEY, SIMPLES_MEI

SNAPSHOT_CUTOFF = 20210831


def orphan_sites(sites: DataFrame, empresa: DataFrame) -> DataFrame:
    """Roots with sites but no company row (pre-aggregated per root first)."""
    per_root = sites.groupBy("cnpj_basico").agg(
        F.count_distinct(*[F.col(c) for c in KEY]).alias("sites"), F.count(F.lit(1)).alias("linhas")
    )
    return per_root.join(empresa.select("cnpj_basico"), "cnpj_basico", "left_anti").select(
        "cnpj_basico", "sites", "linhas"
    )


def companies_without_sites(empresa: DataFrame, sites: DataFrame) -> DataFrame:
    roots = sites.select("cnpj_basico").distinct()
    return empresa.join(roots, "cnpj_basico", "left_anti").select("cnpj_basico", "razao_social")


def lookup_misses(
    sites: DataFrame, empresa: DataFrame, cnae: DataFrame, municipio: DataFrame, pais: DataFrame,
    natureza_juridica: DataFrame,
) -> DataFrame:
    checks = [
        ("municipio", sites, "municipio", municipio),
        ("pais", sites, "pais", pais),
        ("cnae_fiscal_principal", sites, "cnae_fiscal_principal", cnae),
        ("natureza_juridica", empresa, "natureza_juridica", natureza_juridica),
    ]
    out = None
    for label, table, column, lookup in checks:
        counts = (
            table.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("codigo"))
            .agg(F.count(F.lit(1)).alias("linhas"))
        )
        missing = counts.join(lookup.select("codigo"), "codigo", "left_anti").select(
            F.lit(label).alias("coluna"), "codigo", "linhas"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def invalid_dates_report(sites: DataFrame, corte: int = SNAPSHOT_CUTOFF) -> DataFrame:
    def real(c: Column) -> Column:
        return is_real_day(c, 1900, 2099)

    start = F.col("dt_inicio_atividade")
    problems = []
    for name in ["dt_inicio_atividade", "dt_situacao_cadastral", "dt_situacao_especial"]:
        c = F.col(name)
        problems += [
            F.when(c == 0, F.struct(F.lit(name).alias("coluna"), F.lit("zero").alias("problema"))),
            F.when(
                (c != 0) & ~real(c), F.struct(F.lit(name).alias("coluna"), F.lit("invalida").alias("problema"))
            ),
            F.when(real(c) & (c > corte), F.struct(F.lit(name).alias("coluna"), F.lit("futura").alias("problema"))),
        ]
    status = F.col("dt_situacao_cadastral")
    problems.append(
        F.when(
            real(status) & real(start) & (status < start),
            F.struct(F.lit("dt_situacao_cadastral").alias("coluna"), F.lit("antes_inicio").alias("problema")),
        )
    )
    flagged = sites.select(F.explode(F.array_compact(F.array(*problems))).alias("p"))
    return flagged.groupBy(F.col("p.coluna").alias("coluna"), F.col("p.problema").alias("problema")).agg(
        F.count(F.lit(1)).alias("linhas")
    )


def cnpj_check_digit_validation(sites: DataFrame) -> DataFrame:
    keys = sites.select(*KEY).distinct()
    expected = expected_check_digits(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv"))
    wrong = F.coalesce(F.col("dv_esperado") != F.col("cnpj_dv"), F.lit(True))
    return keys.select(*KEY, expected.alias("dv_esperado")).where(wrong)


def matriz_filial_consistency(sites: DataFrame) -> DataFrame:
    per_key = sites.groupBy(*KEY).agg(F.max(F.coalesce(F.col("id_matriz_filial") == 1, F.lit(False))).alias("m"))
    return (
        per_key.groupBy("cnpj_basico")
        .agg(F.count(F.when(F.col("m"), True)).alias("matrizes"), F.count(F.lit(1)).alias("sites"))
        .where(F.col("matrizes") != 1)
    )


def namesake_municipalities(municipio: DataFrame, sites: DataFrame) -> DataFrame:
    shared = (
        municipio.select("descricao", "codigo")
        .distinct()
        .groupBy("descricao")
        .agg(F.count(F.lit(1)).alias("codigos"), F.collect_set("codigo").alias("_codes"))
        .where(F.col("codigos") >= 2)
    )
    per_code = sites.where(F.col("municipio").isNotNull()).groupBy(F.col("municipio").alias("codigo")).agg(
        F.count(F.lit(1)).alias("n")
    )
    codes = shared.select("descricao", F.explode("_codes").alias("codigo"))
    site_counts = codes.join(per_code, "codigo").groupBy("descricao").agg(F.sum("n").alias("sites"))
    return shared.join(site_counts, "descricao", "left").select(
        "descricao", "codigos", F.coalesce("sites", F.lit(0)).cast("bigint").alias("sites")
    )


def duplicate_site_keys(sites: DataFrame) -> DataFrame:
    """KEYs on more than one row: rows (linhas) and distinct versions over all
    30 columns (NULL equal to NULL, as grouping compares them)."""
    columns = [f.name for f in ESTABELECIMENTO.fields]
    versions = sites.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("_n").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
        .where(F.col("linhas") > 1)
    )


def regime_conflicts(simples_mei: DataFrame) -> DataFrame:
    columns = [f.name for f in SIMPLES_MEI.fields]
    rows = simples_mei.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))

    def odd(flag: Column) -> Column:
        return ~F.coalesce(flag.isin("S", "N"), F.lit(False))

    per_root = rows.groupBy("cnpj_basico").agg(
        F.max(F.coalesce((F.col("opcao_simples") == "S") & (F.col("opcao_mei") == "S"), F.lit(False))).alias("ambos"),
        F.max(odd(F.col("opcao_simples")) | odd(F.col("opcao_mei"))).alias("flag"),
        (F.count(F.lit(1)) >= 2).alias("repetido"),
        (F.max("_n") >= 2).alias("duplicado"),
    )
    problems = F.array_compact(
        F.array(*[F.when(F.col(p), F.lit(p)) for p in ["ambos", "flag", "repetido", "duplicado"]])
    )
    return per_root.select("cnpj_basico", F.explode(problems).alias("problema"))


# Reference SQL (DuckDB dialect) over the stage tables registered as views.
_K = "(cnpj_basico || '/' || cnpj_ordem || '/' || cnpj_dv)"

ORPHAN_SITES_SQL = f"""
SELECT cnpj_basico, count(DISTINCT {_K}) AS sites, count(*) AS linhas
FROM estabelecimento WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM empresa WHERE cnpj_basico IS NOT NULL)
GROUP BY 1
"""

COMPANIES_WITHOUT_SITES_SQL = """
SELECT cnpj_basico, razao_social FROM empresa e
WHERE NOT EXISTS (SELECT 1 FROM estabelecimento s WHERE s.cnpj_basico = e.cnpj_basico)
"""

LOOKUP_MISSES_SQL = """
SELECT 'municipio' AS coluna, municipio AS codigo, count(*) AS linhas FROM estabelecimento
WHERE municipio IS NOT NULL AND municipio NOT IN (SELECT codigo FROM municipio) GROUP BY 2
UNION ALL
SELECT 'pais', pais, count(*) FROM estabelecimento
WHERE pais IS NOT NULL AND pais NOT IN (SELECT codigo FROM pais) GROUP BY 2
UNION ALL
SELECT 'cnae_fiscal_principal', cnae_fiscal_principal, count(*) FROM estabelecimento
WHERE cnae_fiscal_principal IS NOT NULL AND cnae_fiscal_principal NOT IN (SELECT codigo FROM cnae) GROUP BY 2
UNION ALL
SELECT 'natureza_juridica', natureza_juridica, count(*) FROM empresa
WHERE natureza_juridica IS NOT NULL AND natureza_juridica NOT IN (SELECT codigo FROM natureza_juridica) GROUP BY 2
"""


def _real_1900_sql(c: str) -> str:
    return f"""({c} BETWEEN 19000101 AND 20991231 AND ({c} // 100) % 100 BETWEEN 1 AND 12
      AND {c} % 100 BETWEEN 1 AND CASE WHEN ({c} // 100) % 100 BETWEEN 1 AND 12
          THEN day(last_day(make_date(CAST({c} // 10000 AS INTEGER), CAST(({c} // 100) % 100 AS INTEGER), 1))) ELSE 0 END)"""


def _invalid_dates_sql() -> str:
    parts = []
    for c in ["dt_inicio_atividade", "dt_situacao_cadastral", "dt_situacao_especial"]:
        parts.append(f"SELECT '{c}' AS coluna, 'zero' AS problema FROM estabelecimento WHERE {c} = 0")
        parts.append(f"SELECT '{c}', 'invalida' FROM estabelecimento WHERE {c} <> 0 AND NOT {_real_1900_sql(c)}")
        parts.append(f"SELECT '{c}', 'futura' FROM estabelecimento WHERE {_real_1900_sql(c)} AND {c} > {SNAPSHOT_CUTOFF}")
    parts.append(
        "SELECT 'dt_situacao_cadastral', 'antes_inicio' FROM estabelecimento WHERE "
        f"{_real_1900_sql('dt_situacao_cadastral')} AND {_real_1900_sql('dt_inicio_atividade')} "
        "AND dt_situacao_cadastral < dt_inicio_atividade"
    )
    return "SELECT coluna, problema, count(*) AS linhas FROM (" + "\nUNION ALL\n".join(parts) + ") GROUP BY 1, 2"


INVALID_DATES_REPORT_SQL = _invalid_dates_sql()


def _check_digits_sql() -> str:
    digits = [f"((cnpj_basico // {10 ** (7 - i)}) % 10)" for i in range(8)] + [
        f"((cnpj_ordem // {10 ** (3 - i)}) % 10)" for i in range(4)
    ]
    s1 = " + ".join(f"{d} * {w}" for d, w in zip(digits, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
    d1 = f"(CASE WHEN ({s1}) % 11 < 2 THEN 0 ELSE 11 - ({s1}) % 11 END)"
    s2 = " + ".join(f"{d} * {w}" for d, w in zip(digits + [d1], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
    d2 = f"(CASE WHEN ({s2}) % 11 < 2 THEN 0 ELSE 11 - ({s2}) % 11 END)"
    return f"""
WITH k AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv FROM estabelecimento),
e AS (SELECT *, CASE WHEN cnpj_basico BETWEEN 0 AND 99999999 AND cnpj_ordem BETWEEN 0 AND 9999
                     THEN CAST(10 * {d1} + {d2} AS BIGINT) END AS dv_esperado FROM k)
SELECT * FROM e WHERE dv_esperado IS NULL OR dv_esperado <> cnpj_dv
"""


CNPJ_CHECK_DIGIT_VALIDATION_SQL = _check_digits_sql()

MATRIZ_FILIAL_CONSISTENCY_SQL = f"""
SELECT cnpj_basico, count(DISTINCT CASE WHEN id_matriz_filial = 1 THEN {_K} END) AS matrizes,
       count(DISTINCT {_K}) AS sites
FROM estabelecimento GROUP BY 1 HAVING matrizes <> 1
"""

NAMESAKE_MUNICIPALITIES_SQL = """
WITH n AS (SELECT descricao, count(DISTINCT codigo) AS codigos FROM municipio GROUP BY 1 HAVING count(DISTINCT codigo) >= 2)
SELECT n.descricao, n.codigos,
       (SELECT count(*) FROM estabelecimento e
        WHERE e.municipio IN (SELECT codigo FROM municipio m WHERE m.descricao = n.descricao)) AS sites
FROM n
"""

DUPLICATE_SITE_KEYS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM estabelecimento GROUP BY ALL)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS versoes
FROM g GROUP BY 1, 2, 3 HAVING sum(n) > 1
"""

REGIME_CONFLICTS_SQL = """
WITH g AS (
    SELECT cnpj_basico, opcao_simples, dt_opcao_simples, dt_exclusao_simples,
           opcao_mei, dt_opcao_mei, dt_exclusao_mei, count(*) AS n
    FROM simples_mei GROUP BY ALL
), p AS (
    SELECT cnpj_basico,
           coalesce(bool_or(opcao_simples = 'S' AND opcao_mei = 'S'), false) AS ambos,
           bool_or(opcao_simples IS NULL OR opcao_simples NOT IN ('S', 'N')
                   OR opcao_mei IS NULL OR opcao_mei NOT IN ('S', 'N')) AS flag,
           count(*) >= 2 AS repetido,
           max(n) >= 2 AS duplicado
    FROM g GROUP BY 1
)
SELECT cnpj_basico, 'ambos' AS problema FROM p WHERE ambos
UNION ALL SELECT cnpj_basico, 'flag' FROM p WHERE flag
UNION ALL SELECT cnpj_basico, 'repetido' FROM p WHERE repetido
UNION ALL SELECT cnpj_basico, 'duplicado' FROM p WHERE duplicado
"""
