"""A five-company register written as raw delivery files, with the answers
derived by hand.  All names, codes and amounts are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

CNAE = [
    (111301, "Cultivo de arroz"),
    (1091101, "Fabricação de pães"),
    (4711302, "Comércio varejista"),
    (4744099, "Comercio de pré-fabricados"),
    (8531700, "Educação superior - graduação"),
    (8532500, "EDUCACAO SUPERIOR - POS"),
]
MUNICIPIO = [(1, "ALFA"), (2, "BOM JESUS"), (3, "BOM JESUS")]
NATUREZA = [(2062, "Limitada"), (2135, "Individual")]
PAIS = [(105, "BRASIL")]

# cnpj_basico, razao_social, natureza_juridica, capital_social, porte_empresa
EMPRESA = [
    (1, "UM", 2062, "1000,50", 3),
    (2, "DOIS", 2135, "200,00", 1),
    (3, "TRES", 2062, "4000,00", 3),
    (4, "QUATRO", 9999, "1.000,00", 3),
    (5, "CINCO", 2062, "50,00", 5),
]
# cnpj_basico, opcao_simples, opcao_mei
SIMPLES = [(1, "S", "S"), (2, "N", "S"), (3, "N", "N"), (5, "S", "N")]

# KEY, situacao, dt_situacao, dt_inicio, principal, secundaria, uf, municipio, pais
SITES = [
    ((1, 1, 10), 2, 20200115, 20200115, "1091101", "4711302,1091101,0111301", "PI", 2, 105),
    ((1, 2, 20), 2, 20200120, 20200120, "4744099", "1091101", "RS", 3, None),
    ((2, 1, 30), 8, 20210831, 20100101, "4711302", "4744099", "SP", 1, None),
    ((2, 2, 40), 2, 0, 20100101, "0111301", None, "SP", 99, None),
    ((2, 3, 50), 2, 20210901, 20210901, "1091101", None, "SP", 1, None),
    ((3, 1, 60), 2, 20200601, 20200601, "8531700", "8532500", "SP", 1, None),
    ((4, 1, 70), 8, 20210101, 20201231, "4711302", "9999999", "SP", 1, None),
    ((9, 1, 80), 2, 20200101, 20200101, "1091101", None, "SP", 1, None),
    ((2, 4, 90), 2, 20100132, 20100132, None, None, "SP", 1, None),
]


def _line(values) -> bytes:
    return ";".join('"' + ("" if v is None else str(v)).replace('"', '""') + '"' for v in values).encode("iso-8859-1")


def _write(root: str, layout: str, rows) -> None:
    os.makedirs(os.path.join(root, layout), exist_ok=True)
    with open(os.path.join(root, layout, f"{layout.upper()}.CSV"), "wb") as fh:
        for r in rows:
            fh.write(_line(r) + b"\n")


def write_register(root: str) -> str:
    _write(root, "cnae", CNAE)
    _write(root, "municipio", MUNICIPIO)
    _write(root, "natureza_juridica", NATUREZA)
    _write(root, "pais", PAIS)
    _write(root, "empresa", [(c, n, nat, None, cap, porte, None) for c, n, nat, cap, porte in EMPRESA])
    _write(root, "simples_mei", [(c, s, None, None, m, None, None) for c, s, m in SIMPLES])
    site_rows = []
    for key, st, dts, dti, prin, sec, uf, mun, pais in SITES:
        row = [None] * 30
        row[0:3] = key
        row[5], row[6], row[9], row[10], row[11], row[12] = st, dts, pais, dti, prin, sec
        row[19], row[20] = uf, mun
        site_rows.append(row)
    _write(root, "estabelecimento", site_rows)
    return root


EXPECTED = {
    "report_active_industries": [(2, "202001", "simples", "BOM JESUS")],
    "report_closed_commerce": [(1, "202108", "mei", "ALFA")],
    "report_new_registrations": [
        (2, "202001", "simples", "BOM JESUS"),
        (1, "201001", "mei", "ALFA"),
        (1, "201001", "mei", None),
    ],
    "report_higher_education_openings": [(2, "2020", "SP")],
    "report_capital_by_activity": [
        (Decimal("4000.00"), "8531700", "Educação superior - graduação", "2020"),
        (Decimal("4000.00"), "8532500", "EDUCACAO SUPERIOR - POS", "2020"),
        (Decimal("1000.50"), "1091101", "Fabricação de pães", "2020"),
        (Decimal("1000.50"), "4711302", "Comércio varejista", "2020"),
        (Decimal("1000.50"), "4744099", "Comercio de pré-fabricados", "2020"),
    ],
    "report_capital_by_legal_form": [
        (Decimal("2000.33"), 2062, "Limitada", "2020"),
        (None, 9999, None, "2020"),
    ],
}

BRIDGE = {
    (1, 1, 10): {"1091101", "4711302"},
    (1, 2, 20): {"1091101", "4744099"},
    (2, 1, 30): {"4711302", "4744099"},
    (2, 2, 40): {"111301"},
    (2, 3, 50): {"1091101"},
    (3, 1, 60): {"8531700", "8532500"},
    (4, 1, 70): {"4711302"},
}
