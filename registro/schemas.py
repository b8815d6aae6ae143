"""Layouts of the company register and the names used across the library.

The register arrives as seven positional, headerless text layouts.  Their
column order and types are the data contract: codes, postcodes and phones are
64-bit integers (leading zeros are lost), small enumerations are 32-bit
integers, dates are integers ``yyyyMMdd`` and money stays text until the
trusted layer parses it.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Composite key of a site (establishment): company root, site number, check digits.
KEY = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType()}


def _layout(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


EMPRESA = _layout(
    "cnpj_basico bigint, razao_social string, natureza_juridica bigint,"
    " qualificacao_responsavel bigint, capital_social string, porte_empresa int,"
    " ente_federativo_responsavel string"
)

ESTABELECIMENTO = _layout(
    "cnpj_basico bigint, cnpj_ordem bigint, cnpj_dv bigint, id_matriz_filial int,"
    " nome_fantasia string, situacao_cadastral int, dt_situacao_cadastral bigint,"
    " motivo_situacao_cadastral bigint, nome_cidade_exterior string, pais bigint,"
    " dt_inicio_atividade bigint, cnae_fiscal_principal bigint, cnae_fiscal_secundaria string,"
    " tipo_logradouro string, logradouro string, numero string, complemento string,"
    " bairro string, cep bigint, uf string, municipio bigint,"
    " ddd_1 int, telefone_1 bigint, ddd_2 int, telefone_2 bigint, ddd_fax int, fax bigint,"
    " correio_eletronico string, situacao_especial string, dt_situacao_especial bigint"
)

SIMPLES_MEI = _layout(
    "cnpj_basico bigint, opcao_simples string, dt_opcao_simples bigint,"
    " dt_exclusao_simples bigint, opcao_mei string, dt_opcao_mei bigint, dt_exclusao_mei bigint"
)

LOOKUP = _layout("codigo bigint, descricao string")

# Stage layouts in the order a refresh loads them.
LAYOUTS: dict[str, StructType] = {
    "empresa": EMPRESA,
    "estabelecimento": ESTABELECIMENTO,
    "simples_mei": SIMPLES_MEI,
    "cnae": LOOKUP,
    "municipio": LOOKUP,
    "natureza_juridica": LOOKUP,
    "pais": LOOKUP,
}

LOOKUPS = ["cnae", "municipio", "natureza_juridica", "pais"]

# The natural key of each stage layout, used when a delivery replaces rows.
LAYOUT_KEYS: dict[str, list[str]] = {
    "empresa": ["cnpj_basico"],
    "estabelecimento": KEY,
    "simples_mei": ["cnpj_basico"],
    "cnae": ["codigo"],
    "municipio": ["codigo"],
    "natureza_juridica": ["codigo"],
    "pais": ["codigo"],
}

TRUSTED_TABLES = ["dm_empresa", "dm_cnpj_por_cnae"]

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")


def layout_schema(name: str) -> StructType:
    """Return the stage schema of a layout, refusing unknown names."""
    if name not in LAYOUTS:
        raise ValueError(f"unknown layout {name!r}; expected one of {sorted(LAYOUTS)}")
    return LAYOUTS[name]


def check_identifier(name: str, what: str = "name") -> str:
    """Validate a database or table name before it is pasted into SQL or paths."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"invalid {what} {name!r}")
    return name


def integer_positions(name: str) -> list[int]:
    """0-based positions of the integer-typed columns of a layout."""
    return [
        i
        for i, f in enumerate(layout_schema(name).fields)
        if isinstance(f.dataType, (LongType, IntegerType))
    ]
