"""The trusted tables and reports against plain Python loops over the stage tables."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from registro.functions.money import parse_money
from registro.operators.trusted import WIDE_COLUMNS, bridge_table
from registro.plans import trusted_jobs
from registro.sources.register import Register

FOLDERS = ["sf0.01", "odd"]


class Plain:
    """Sites joined to their company and options, and their described activities."""

    def __init__(self, reg: Register):
        names = {t: dict(reg.table(t).collect()) for t in ("municipio", "pais", "natureza_juridica")}
        self.described = defaultdict(set)
        for code, text in reg.cnae.collect():
            self.described[str(code)].add(text)
        options, sites = defaultdict(list), defaultdict(list)
        for x in reg.simples_mei.collect():
            options[x.cnpj_basico].append(x)
        for x in reg.estabelecimento.collect():
            sites[x.cnpj_basico].append(x)
        self.rows, self.activities = [], set()
        for company in reg.empresa.withColumn("capital", parse_money(F.col("capital_social"))).collect():
            for site in sites.get(company.cnpj_basico, [None]):
                for option in site and options.get(site.cnpj_basico) or [None]:
                    for activity in site and self.described.get(str(site.cnae_fiscal_principal)) or [None]:
                        place = (names["municipio"].get(site.municipio), names["pais"].get(site.pais)) if site else (None, None)
                        self.rows.append((company, site, option, activity, *place, names["natureza_juridica"].get(company.natureza_juridica)))
                if site:
                    codes = [str(site.cnae_fiscal_principal)] if site.cnae_fiscal_principal is not None else []
                    codes += site.cnae_fiscal_secundaria.split(",") if site.cnae_fiscal_secundaria is not None else []
                    self.activities |= {(*site[:3], code, text) for code in codes for text in self.described.get(code, ())}

    def cohort(self, status, date, keywords=None) -> Counter:
        found = Counter()
        keys = {x[:3] for x in self.activities if keywords and any(k in x[4].lower() for k in keywords)}
        for _, site, option, _, town, *_ in self.rows:
            if site and option and site.situacao_cadastral == status and 20100101 <= (site[date] or 0) <= 20210831:
                regime = "simples" if option.opcao_simples == "S" else "mei" if option.opcao_mei == "S" else None
                if regime and (not keywords or site[:3] in keys):
                    found[str(site[date])[:6], regime, town] += 1
        return found


@pytest.fixture(scope="module", params=FOLDERS)
def loaded(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Register(spark, root), Plain(Register(spark, root))


def test_wide_table_and_bridge(loaded):
    _, reg, plain = loaded
    wide = trusted_jobs.wide_from_stage(reg)
    assert wide.columns == WIDE_COLUMNS
    columns = [
        "razao_social", "capital_social", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "situacao_cadastral", "opcao_simples", "dt_opcao_mei",
        "desc_cnae_principal", "desc_municipio", "desc_pais", "desc_natureza_juridica",
    ]
    expected = Counter(
        (c.razao_social, c.capital, *(s[:3] if s else [None] * 3), s and s.situacao_cadastral, o and o.opcao_simples, o and o.dt_opcao_mei, *rest)
        for c, s, o, *rest in plain.rows
    )
    assert Counter(map(tuple, wide.select(columns).collect())) == expected
    bridge = [tuple(x) for x in bridge_table(wide, reg.cnae).collect()]
    assert len(bridge) == len(set(bridge)) and set(bridge) == plain.activities


@pytest.mark.parametrize(
    "name,status,date,keywords",
    [
        ("report_new_registrations", 2, "dt_inicio_atividade", None),
    ],
)
def test_cohort_reports(spark, loaded, name, status, date, keywords):
    root, _, plain = loaded
    rows = [tuple(x) for x in getattr(trusted_jobs, name)(spark, root).collect()]
    assert {x[1:]: x[0] for x in rows} == plain.cohort(status, date, keywords)
    assert [x[1] for x in rows] == sorted((x[1] for x in rows), reverse=True)
