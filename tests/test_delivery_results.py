"""Results of delivery and cohort jobs against plain loops over the same rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from registro.functions.money import parse_money
from registro.operators import delivery
from registro.operators.delivery import winning_rows
from registro.plans import delivery_jobs, trusted_jobs
from registro.plans.refresh import STAGE_DATABASE, Warehouse
from registro.schemas import KEY, LAYOUTS
from registro.sources.register import Register


def key_of(row) -> tuple:
    return tuple(row[k] for k in KEY)


def test_one_row_for_each_site_with_its_latest_status(spark, odd, tmp_path):
    groups = {}
    for row in Register(spark, odd).estabelecimento.collect():
        groups.setdefault(key_of(row), []).append(row)
    found = delivery_jobs.deduplicate_estabelecimento(spark, odd, str(tmp_path)).collect()
    assert len(found) == len(groups)
    for *key, date, status, copies in found:
        rows = groups[tuple(key)]
        dates = [x.dt_situacao_cadastral for x in rows if x.dt_situacao_cadastral is not None]
        latest = max(dates, default=None)
        assert (date, copies) == (latest, len(rows))
        assert status in {x.situacao_cadastral for x in rows if x.dt_situacao_cadastral == latest}


def test_status_changes_of_a_delivery(spark, small):
    reg = Register(spark, small)
    stored = {}
    for row in reg.estabelecimento.collect():
        stored.setdefault(key_of(row), set()).add(row.situacao_cadastral)
    want = Counter()
    for row in winning_rows(reg.remessa_linha, "estabelecimento").collect():
        want.update((before, row.situacao_cadastral) for before in stored.get(key_of(row), {None}))
    found = {(x.de, x.para): x.sites for x in delivery_jobs.delivery_status_transitions(spark, small).collect()}
    assert found == want and any(before is not None for before, _ in found)


def test_capital_changes_of_a_delivery(spark, small):
    reg = Register(spark, small)
    capital = lambda rows: rows.select("cnpj_basico", parse_money(F.col("capital_social")).alias("v")).collect()
    new = dict(capital(winning_rows(reg.remessa_linha, "empresa")))
    want = {(root, before, new[root]) for root, before in capital(reg.empresa) if root in new and before != new[root]}
    found = delivery_jobs.delivery_capital_changes(spark, small).collect()
    assert {tuple(x) for x in found} == want and len(found) == len(want) > 0


def test_sites_of_a_sector_by_start_month_and_state(spark, small):
    reg = Register(spark, small)
    described = {}
    for row in reg.cnae.collect():
        described.setdefault(str(row.codigo), []).append(row.descricao.lower())
    bakeries = {code for code, texts in described.items() if any("padaria" in x or "pães" in x for x in texts)}
    wide = trusted_jobs.wide_from_stage(reg).where("cnpj_basico is not null").collect()
    codes = lambda row: {str(row.cnae_fiscal_principal), *(row.cnae_fiscal_secundaria or "").split(",")}
    chosen = {key_of(row) for row in wide if codes(row) & bakeries}
    want = Counter(
        (str(row.dt_inicio_atividade)[:6], row.uf)
        for row in wide
        if key_of(row) in chosen and row.situacao_cadastral == 2 and 20100101 <= (row.dt_inicio_atividade or 0) <= 20210831
    )
    found = {(x.ano_mes, x.uf): x.qtde for x in trusted_jobs.sector_cohort_counts(spark, small).collect()}
    assert found == want and found


def test_clean_lines_are_loaded_by_layout(spark, odd, tmp_path):
    delivery_jobs.quarantine_malformed_lines(spark, odd, str(tmp_path)).collect()
    clean = delivery.classify_lines(Register(spark, odd).remessa_linha).where("motivo is null").drop("motivo")
    stored = Warehouse(spark, str(tmp_path))
    for layout in LAYOUTS:
        expected = delivery.parsed_delivery(clean, layout).drop(*delivery.ORIGIN)
        assert Counter(map(tuple, stored.read(f"{STAGE_DATABASE}_limpo", layout).collect())) == Counter(map(tuple, expected.collect()))
