"""Per-row derivations on sites and companies: date slices, regime labels,
postal address lines, phone numbers and parsed share capital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions.dates import digits
from registro.functions.money import parse_money
from registro.functions.regime import regime_label
from registro.functions.text import squash_spaces, zero_pad
from registro.operators.skew import ROW, salted_join, with_row_position
from registro.schemas import KEY


def site_date_parts(sites: DataFrame) -> DataFrame:
    start, status = F.col("dt_inicio_atividade"), F.col("dt_situacao_cadastral")
    return sites.select(
        *KEY,
        digits(start, 1, 4).alias("ano_inicio"),
        digits(start, 1, 6).alias("ano_mes_inicio"),
        digits(status, 1, 4).alias("ano_situacao"),
        digits(status, 5, 2).alias("mes_situacao"),
    )


def site_regime_label(sites: DataFrame, simples_mei: DataFrame) -> DataFrame:
    """Every site row with its company's regime label (one row per matching
    regime row, NULL label when none).  Salted on the root, which chains skew."""
    regimes = simples_mei.select("cnpj_basico", "opcao_simples", "opcao_mei")
    joined = salted_join(
        with_row_position(sites).select(*KEY, ROW), regimes, keys=["cnpj_basico"],
        spread_by=["cnpj_ordem", "cnpj_dv", ROW], how="left",
    )
    return joined.select(*KEY, regime_label(F.col("opcao_simples"), F.col("opcao_mei")).alias("regime"))


def _part(col) -> F.Column:
    text = F.upper(squash_spaces(col))
    return F.when(F.length(text) > 0, text)


def format_site_address(sites: DataFrame, municipio: DataFrame) -> DataFrame:
    names = municipio.select(F.col("codigo").alias("_mun_code"), F.col("descricao").alias("_mun_name"))
    rows = sites.join(names, sites["municipio"] == names["_mun_code"], "left")
    cep8 = zero_pad(F.col("cep"), 8)
    parts = [
        _part(F.col("tipo_logradouro")),
        _part(F.col("logradouro")),
        _part(F.col("numero")),
        _part(F.col("complemento")),
        _part(F.col("bairro")),
        cep8,
        _part(F.col("_mun_name")),
        _part(F.col("uf")),
    ]
    return rows.select(*KEY, F.concat_ws(", ", *parts).alias("endereco"))


PHONE_SLOTS = [("1", "ddd_1", "telefone_1"), ("2", "ddd_2", "telefone_2"), ("fax", "ddd_fax", "fax")]


def normalize_phones(sites: DataFrame) -> DataFrame:
    slots = F.array(
        *[
            F.struct(F.lit(slot).alias("slot"), F.col(ddd).cast("bigint").alias("ddd"), F.col(num).alias("numero"))
            for slot, ddd, num in PHONE_SLOTS
        ]
    )
    rows = sites.select(*KEY, F.explode(slots).alias("p")).where(F.col("p.numero").isNotNull())
    ddd, numero = F.col("p.ddd"), F.col("p.numero")
    telefone = F.when(
        ddd.isNotNull(),
        F.concat(F.lit("+55"), zero_pad(ddd, 2), numero.cast("string")),
    )
    valido = F.coalesce(ddd.between(11, 99) & numero.between(10_000_000, 999_999_999), F.lit(False))
    return rows.select(*KEY, F.col("p.slot").alias("slot"), telefone.alias("telefone"), valido.alias("valido"))


def parse_capital(empresa: DataFrame) -> DataFrame:
    capital = parse_money(F.col("capital_social"))
    return empresa.select(
        "cnpj_basico", "capital_social", capital.alias("capital"), capital.isNotNull().alias("valido")
    )


def bad_capital_values(empresa: DataFrame) -> DataFrame:
    return empresa.where(
        F.col("capital_social").isNotNull() & parse_money(F.col("capital_social")).isNull()
    ).select("cnpj_basico", "capital_social")


# Reference SQL (DuckDB dialect) over the stage tables registered as views.
SITE_DATE_PARTS_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
       substr(CAST(dt_inicio_atividade AS VARCHAR), 1, 4) AS ano_inicio,
       substr(CAST(dt_inicio_atividade AS VARCHAR), 1, 6) AS ano_mes_inicio,
       substr(CAST(dt_situacao_cadastral AS VARCHAR), 1, 4) AS ano_situacao,
       substr(CAST(dt_situacao_cadastral AS VARCHAR), 5, 2) AS mes_situacao
FROM estabelecimento
"""

SITE_REGIME_LABEL_SQL = """
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv,
       CASE WHEN s.opcao_simples = 'S' THEN 'simples' WHEN s.opcao_mei = 'S' THEN 'mei' END AS regime
FROM estabelecimento e LEFT JOIN simples_mei s ON s.cnpj_basico = e.cnpj_basico
"""


def _part_sql(c: str) -> str:
    spaces = "\\s\u00a0\u2007\u202f\u3000"
    return f"nullif(upper(trim(regexp_replace({c}, '[{spaces}]+', ' ', 'g'))), '')"


FORMAT_SITE_ADDRESS_SQL = f"""
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv,
       concat_ws(', ', {_part_sql('e.tipo_logradouro')}, {_part_sql('e.logradouro')}, {_part_sql('e.numero')},
                 {_part_sql('e.complemento')}, {_part_sql('e.bairro')},
                 CASE WHEN length(CAST(e.cep AS VARCHAR)) >= 8 THEN CAST(e.cep AS VARCHAR) ELSE lpad(CAST(e.cep AS VARCHAR), 8, '0') END,
                 {_part_sql('m.descricao')}, {_part_sql('e.uf')}) AS endereco
FROM estabelecimento e LEFT JOIN municipio m ON m.codigo = e.municipio
"""

NORMALIZE_PHONES_SQL = """
WITH p AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, '1' AS slot, ddd_1 AS ddd, telefone_1 AS numero FROM estabelecimento
    UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, '2', ddd_2, telefone_2 FROM estabelecimento
    UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'fax', ddd_fax, fax FROM estabelecimento
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, slot,
       CASE WHEN ddd IS NOT NULL THEN '+55' ||
            CASE WHEN length(CAST(ddd AS VARCHAR)) >= 2 THEN CAST(ddd AS VARCHAR) ELSE lpad(CAST(ddd AS VARCHAR), 2, '0') END
            || CAST(numero AS VARCHAR) END AS telefone,
       coalesce(ddd BETWEEN 11 AND 99 AND numero BETWEEN 10000000 AND 999999999, false) AS valido
FROM p WHERE numero IS NOT NULL
"""
