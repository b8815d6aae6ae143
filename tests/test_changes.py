"""What deliveries change, against plain loops over the same tables."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from registro.functions.money import parse_money
from registro.operators import changes
from registro.operators import delivery as D
from registro.plans import delivery_jobs, quality_jobs, refresh, trusted_jobs
from registro.schemas import LAYOUTS
from registro.sources.delimited import parse_lines
from registro.sources.register import Register


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def key(r):
    return r.cnpj_basico, r.cnpj_ordem, r.cnpj_dv


def winners(reg, delivery, layout, of):
    latest = {}
    for r in sorted(parse_lines(reg.table(delivery), layout).collect(), key=lambda r: (r.arquivo, r.linha)):
        if None not in (of(r) if isinstance(of(r), tuple) else (of(r),)):
            latest[of(r)] = r
    return latest


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_site_relocations(spark, root):
    reg = Register(spark, root)
    delivered = winners(reg, "remessa_seguinte", "estabelecimento", key)
    differs = lambda a, b: a is not None and b is not None and a != b
    moves = defaultdict(set)
    for s in reg.estabelecimento.collect():
        d = delivered.get(key(s))
        if d and (differs(s.municipio, d.municipio) or differs(s.uf, d.uf)):
            moves[s.uf, d.uf].add(key(s))
    expected = Counter((*g, len(sites)) for g, sites in moves.items())
    assert expected and rows_of(delivery_jobs.site_relocations(spark, root)) == expected


def test_capital_changes(spark, root):
    reg = Register(spark, root)
    money = lambda df: df.withColumn("capital_social", parse_money(F.col("capital_social")))
    delivered = D.winning_rows(reg.table("remessa_seguinte"), "empresa")
    new = {r.cnpj_basico: r for r in money(delivered).collect()}
    old = money(reg.empresa).collect()
    known = {r.cnpj_basico for r in old}
    totals = defaultdict(lambda: [0, 0, 0])
    for r in old:
        totals[r.natureza_juridica][0] += r.capital_social or 0
        totals[r.natureza_juridica][1] += 0 if r.cnpj_basico in new else r.capital_social or 0
    for r in new.values():
        totals[r.natureza_juridica][1] += r.capital_social or 0
        totals[r.natureza_juridica][2] += 0 if r.cnpj_basico in known else r.capital_social or 0
    got = delivery_jobs.capital_changes_by_legal_form(spark, root).collect()
    assert {r.natureza_juridica: [r.antes, r.depois, r.novas] for r in got} == totals and len(got) == len(totals)
    assert all(r.variacao == r.depois - r.antes for r in got)


def test_regime_transitions(spark, root):
    reg = Register(spark, root)
    month = lambda d: d // 100 if d and 10000101 <= d <= 99991231 else None
    companies = defaultdict(list)
    for r in reg.simples_mei.where("cnpj_basico is not null").collect():
        dates = r.dt_opcao_simples, r.dt_exclusao_simples, r.dt_opcao_mei, r.dt_exclusao_mei
        companies[r.cnpj_basico].append([month(d) for d in dates])
    sizes = defaultdict(set)
    for r in reg.empresa.collect():
        sizes[r.cnpj_basico].add(r.porte_empresa)
    inside = lambda start, end, m: start is not None and start <= m and not (end is not None and end <= m)
    expected = Counter()
    for root_number, rows in companies.items():
        before = "nenhum"
        for m in sorted({m for r in rows for m in r if m is not None}):
            simples, mei = any(inside(*r[:2], m) for r in rows), any(inside(*r[2:], m) for r in rows)
            now = "simples" if simples else "mei" if mei else "nenhum"
            if now != before:
                expected.update((str(m), size, before, now) for size in sizes.get(root_number, {None}))
            before = now
    got = quality_jobs.regime_transitions_by_size(spark, root).collect()
    assert {tuple(r)[:4]: r.empresas for r in got} == expected


def test_monthly_stock(spark, root):
    reg = Register(spark, root)
    wanted = {
        key(r) for r in trusted_jobs.activities_from_stage(reg).collect()
        if any(w in r.desc_cnae.lower() for w in ("fabrica", "fábrica"))
    }
    counts = lambda d: d is not None and 10000101 <= d <= 99991231
    expected = Counter()
    for w in trusted_jobs.wide_from_stage(reg).collect():
        if key(w) not in wanted or "S" not in (w.opcao_simples, w.opcao_mei) or not counts(w.dt_inicio_atividade):
            continue
        for m in (y * 100 + i for y in range(2010, 2022) for i in range(1, 13) if y * 100 + i <= 202108):
            later = counts(w.dt_situacao_cadastral) and w.dt_situacao_cadastral // 100 > m
            if w.dt_inicio_atividade // 100 <= m and (w.situacao_cadastral == 2 or later):
                expected[str(m), "simples" if w.opcao_simples == "S" else "mei", w.desc_municipio] += 1
    got = trusted_jobs.active_industries_monthly_stock(spark, root).collect()
    assert {tuple(r)[1:]: r.qtde_industrias_ativas for r in got} == expected and len(got) == len(expected)


def test_column_profile(spark, root):
    reg = Register(spark, root)
    got = {(r.tabela, r.coluna): tuple(r)[2:] for r in delivery_jobs.delivery_column_profile(spark, root).collect()}
    expected = {}
    for layout, schema in LAYOUTS.items():
        stored, delivered = reg.table(layout).collect(), parse_lines(reg.remessa_linha, layout).collect()
        for name in schema.fieldNames():
            a, b = [r[name] for r in stored], [r[name] for r in delivered]
            seen, sent = set(a) - {None}, set(b) - {None}
            expected[layout, name] = (
                len(a), a.count(None), len(seen), len(b), b.count(None), len(sent), len(sent - seen)
            )
    assert got == expected


def test_possible_successors(spark):
    base = dict.fromkeys([f.name for f in LAYOUTS["estabelecimento"].fields])

    def site(number, status, since, opened, **other):
        # Made-up sites at one address.
        row = dict(base, cnpj_basico=number, cnpj_ordem=1, cnpj_dv=0, situacao_cadastral=status, cep=1000,
                   logradouro="Rua  das Flores", numero="10", cnae_fiscal_principal=4721102,
                   dt_situacao_cadastral=since, dt_inicio_atividade=opened)
        return tuple((row | other).values())

    rows = [
        site(1, 8, 20200101, 20100101),
        site(1, 8, 20200110, 20100101),
        site(2, 2, 20200110, 20200110, logradouro="RUA DAS\u00a0FLORES ", complemento=" "),
        site(3, 2, 20200629, 20200629),  # 180 days after the first date
        site(4, 2, 20200710, 20200710),  # too late
        site(5, 2, 20191231, 20191231),  # too early
        site(6, 2, 20200110, 20200110, numero=""),
        site(7, 2, 20200110, 20200110, complemento="fundos"),
        site(8, 2, 20200110, 20200230),  # no such day
        site(1, 2, 20200111, 20200111, cnpj_ordem=2),  # the same company
    ]
    sites = spark.createDataFrame(rows, LAYOUTS["estabelecimento"])
    got = {(r.cnpj_basico, r.novo_basico): r.dias for r in changes.possible_successors(sites).collect()}
    assert got == {(1, 2): 0, (1, 3): (date(2020, 6, 29) - date(2020, 1, 10)).days}


def test_company_documents(spark, root, tmp_path):
    reg = Register(spark, root)
    got = delivery_jobs.export_company_documents(spark, root, str(tmp_path / "out"))
    sites = defaultdict(set)
    for r in reg.estabelecimento.collect():
        sites[r.cnpj_basico].add((r.cnpj_ordem, r.cnpj_dv))
    codes = defaultdict(list)
    for r in quality_jobs.explode_activity_codes(spark, root).collect():
        codes[key(r)].append(r.codigo)
    rows = got.collect()
    assert len(rows) == reg.empresa.count()
    for r in rows:
        assert [(s.cnpj_ordem, s.cnpj_dv) for s in r.sites] == sorted(sites[r.cnpj_basico])
        for s in r.sites:
            assert s.atividades == sorted(codes[r.cnpj_basico, s.cnpj_ordem, s.cnpj_dv])


def test_monthly_deliveries_carry_on_and_are_applied_once(spark, root, tmp_path):
    reg, folder = Register(spark, root), str(tmp_path / "tables")
    first = delivery_jobs.merge_delivery_companies(spark, root, folder)
    result = {(r.remessa, r.tabela): tuple(r)[2:] for r in delivery_jobs.apply_monthly_deliveries(spark, root, folder).collect()}
    companies = [r.cnpj_basico for r in reg.empresa.collect()]
    for number, delivery in enumerate(("remessa_linha", "remessa_seguinte"), 1):
        delivered = set(winners(reg, delivery, "empresa", lambda r: r.cnpj_basico))
        known = delivered & set(companies)
        companies = [c for c in companies if c not in delivered] + list(delivered)
        assert result[number, "empresa"] == (len(delivered - known), len(known), len(companies))
    assert first.count() == result[1, "empresa"][2]
    versions = {(r.cnpj_basico, r.cnpj_ordem, r.cnpj_dv, r.situacao_cadastral, r.dt_situacao_cadastral)
                for rows in (reg.estabelecimento.collect(), *(winners(reg, d, "estabelecimento", key).values() for d in ("remessa_linha", "remessa_seguinte")))
                for r in rows}
    assert result[2, "historico_situacao"] == (None, None, len(versions))
    wh = refresh.Warehouse(spark, folder)
    before = {name: len(wh.manifests(refresh.STAGE_DATABASE, name)) for name in delivery_jobs.MERGED}
    again = {(r.remessa, r.tabela): tuple(r)[2:] for r in delivery_jobs.apply_monthly_deliveries(spark, root, folder).collect()}
    assert again == result and before == dict.fromkeys(delivery_jobs.MERGED, 2)
    assert {name: len(wh.manifests(refresh.STAGE_DATABASE, name)) for name in delivery_jobs.MERGED} == before


def test_values_are_counted_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "ROWS_IN_A_TASK", 100)
    # One file, copies included.
    spark.range(1000).select((F.col("id") % 3).alias("codigo"), F.lit("x").alias("descricao")).coalesce(1).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    dealt = changes._dealt(rows)
    sizes = [x["count"] for x in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 250
    profile = changes.column_profile({"pais": rows}, spark.createDataFrame([], "arquivo string, linha long, conteudo binary"))
    found = {x.coluna: (x.linhas, x.nulos, x.distintos) for x in profile.collect()}
    assert found == {"codigo": (1000, 0, 3), "descricao": (1000, 0, 1)}
