"""The trusted layer: the wide site table and the site-to-activity bridge.

``wide_table`` denormalises the register: every company joined to each of its
sites, the four lookups, the company's tax-regime options and the parsed
share capital.  A company without sites keeps one row whose site columns are
NULL; a site whose company is missing is left out.

``site_activities`` turns every site's primary code and secondary code list
into one described row per (site, activity code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions.dates import month, year
from registro.functions.money import parse_money
from registro.operators.skew import ROW, heavy_keys, salted_join, with_row_position
from registro.schemas import ESTABELECIMENTO, KEY, SIMPLES_MEI

COMPANY_COLUMNS = [
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte_empresa",
    "ente_federativo_responsavel",
]
SITE_COLUMNS = [f.name for f in ESTABELECIMENTO.fields]
REGIME_COLUMNS = [f.name for f in SIMPLES_MEI.fields if f.name != "cnpj_basico"]
WIDE_COLUMNS = (
    COMPANY_COLUMNS
    + SITE_COLUMNS
    + ["desc_municipio", "desc_pais", "desc_natureza_juridica"]
    + REGIME_COLUMNS
    + ["desc_cnae_principal", "ano_situacao_cadastral", "mes_situacao_cadastral"]
)
# The company of a wide row, also of one without a site, whose KEY is NULL.
ROOT = "raiz"
BRIDGE_COLUMNS = KEY + ["cnae", "desc_cnae"]


def _describe(df: DataFrame, lookup: DataFrame, code_col: str, name: str) -> DataFrame:
    """Left-join a code lookup and add its description as ``name``.

    Lookups are national code lists of a few thousand rows; Spark broadcasts
    them from their measured file size and falls back to a shuffle join if one
    ever outgrows the broadcast threshold.
    """
    desc = lookup.select(F.col("codigo").alias(f"_{name}_code"), F.col("descricao").alias(name))
    return df.join(desc, df[code_col] == desc[f"_{name}_code"], "left").drop(f"_{name}_code")


def wide_table(
    empresa: DataFrame,
    estabelecimento: DataFrame,
    simples_mei: DataFrame,
    cnae: DataFrame,
    municipio: DataFrame,
    natureza_juridica: DataFrame,
    pais: DataFrame,
    salt_buckets: int = 64,
    heavy_root_rows: int = 100_000,
    with_root: bool = False,
    by_company: bool = False,
) -> DataFrame:
    """Build the wide table (48 columns, in order; ``with_root`` adds each row's company as
    ``ROOT``).

    With ``by_company`` the three large tables are stored by company, without heavy
    roots (see ``plans.company_buckets``), and are joined where they lie.

    Plan: companies are joined to their regime options first, then to their
    sites; both joins are salted on heavy roots (a few national chains own a
    large share of all sites, and a root's regime row may be repeated).  The
    sites are read twice: once to count the rows of each root, which gives
    both the heavy roots and the companies without sites, and once to join.
    """
    companies = _describe(
        empresa.select(
            "cnpj_basico",
            "razao_social",
            "natureza_juridica",
            "qualificacao_responsavel",
            parse_money(F.col("capital_social")).alias("capital_social"),
            "porte_empresa",
            "ente_federativo_responsavel",
        ),
        natureza_juridica,
        "natureza_juridica",
        "desc_natureza_juridica",
    )

    def joined(large: DataFrame, small: DataFrame, source: DataFrame, spread_by: list[str], how: str) -> DataFrame:
        if by_company:
            return large.join(small, "cnpj_basico", how)
        hot = heavy_keys(source, ["cnpj_basico"], heavy_root_rows)
        return salted_join(large, small, ["cnpj_basico"], spread_by, how, salt_buckets, hot=hot)

    regimes = with_row_position(simples_mei).select("cnpj_basico", *REGIME_COLUMNS, ROW)
    with_regimes = joined(regimes, companies, simples_mei, [ROW], "right").drop(ROW)

    # The row position spreads a heavy root's rows over the salt buckets even
    # when they are exact copies of one site.
    sites = with_row_position(estabelecimento).select(*SITE_COLUMNS, ROW)
    sites = _describe(sites, municipio, "municipio", "desc_municipio")
    sites = _describe(sites, pais, "pais", "desc_pais")
    sites = _describe(sites, cnae, "cnae_fiscal_principal", "desc_cnae_principal")
    with_sites = joined(sites, with_regimes, estabelecimento, ["cnpj_ordem", "cnpj_dv", ROW], "inner")
    with_sites = with_sites.drop(ROW).withColumn(ROOT, F.col("cnpj_basico"))

    # The same count of rows for each root as above, so Spark runs it once.
    site_roots = heavy_keys(estabelecimento, ["cnpj_basico"], 1).select("cnpj_basico")
    without_sites = companies.join(site_roots, "cnpj_basico", "left_anti").withColumnRenamed("cnpj_basico", ROOT)
    wide = with_sites.unionByName(without_sites, allowMissingColumns=True)
    return wide.select(
        *wide.columns,
        year(F.col("dt_situacao_cadastral")).alias("ano_situacao_cadastral"),
        month(F.col("dt_situacao_cadastral")).alias("mes_situacao_cadastral"),
    ).select(*WIDE_COLUMNS, *([ROOT] if with_root else []))


def code_tokens(principal, secundaria):
    """The activity tokens of a row as the bridge reads them: the primary code
    in decimal, then the secondary list, joined by ',' (NULL parts skipped) and
    split on ',' without trimming."""
    return F.split(F.concat_ws(",", principal.cast("string"), secundaria), ",")


def site_activities(rows: DataFrame, cnae: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct (KEY, cnae, desc_cnae) over rows carrying KEY and both code
    columns.

    Tokens compare with the lookup code written in decimal, so a zero-padded
    secondary code such as '0111301' or an empty token matches nothing.  A code
    listed twice, as primary and secondary, or on repeated rows appears once.
    With ``distinct=False`` the same rows may repeat: enough for questions
    that only ask whether a site has some activity, and one shuffle cheaper.
    """
    tokens = rows.where(F.col("cnpj_basico").isNotNull()).select(
        *KEY,
        F.explode(
            F.array_distinct(code_tokens(F.col("cnae_fiscal_principal"), F.col("cnae_fiscal_secundaria")))
        ).alias("cnae"),
    )
    described = cnae.select(F.col("codigo").cast("string").alias("_code"), F.col("descricao").alias("desc_cnae"))
    matched = tokens.join(described, tokens["cnae"] == described["_code"], "inner").select(*BRIDGE_COLUMNS)
    return matched.distinct() if distinct else matched


def bridge_table(wide: DataFrame, cnae: DataFrame) -> DataFrame:
    """The bridge built from the (saved) wide table."""
    return site_activities(wide, cnae)
