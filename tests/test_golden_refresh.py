import os

import pytest
from registro.plans import refresh
from tests import golden


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    raw = golden.write_register(str(base / "raw"))
    wh = str(base / "warehouse")
    counts = {r.tabela: r.linhas for r in refresh.snapshot_refresh(spark, raw, warehouse=wh).collect()}
    return raw, wh, counts


def test_refresh_counts_and_catalog(spark, refreshed):
    _, wh, counts = refreshed
    assert counts == {
        "empresa": 5, "estabelecimento": 9, "simples_mei": 4, "cnae": 6, "municipio": 3,
        "natureza_juridica": 2, "pais": 1, "dm_empresa": 9, "dm_cnpj_por_cnae": 11,
    }
    assert spark.catalog.tableExists(f"{refresh.TRUSTED_DATABASE}.dm_empresa")
    assert spark.table(f"{refresh.STAGE_DATABASE}.estabelecimento").count() == 9


def test_wide_table_semantics(spark, refreshed):
    _, wh, _ = refreshed
    wide = refresh.Warehouse(spark, wh).read(refresh.TRUSTED_DATABASE, "dm_empresa")
    rows = {(r.cnpj_basico, r.cnpj_ordem, r.cnpj_dv): r for r in wide.collect()}
    assert (9, 1, 80) not in rows  # a site without company is dropped
    cinco = rows[(None, None, None)]
    assert cinco.razao_social == "CINCO" and cinco.opcao_simples is None
    d = rows[(2, 2, 40)]
    assert (d.ano_situacao_cadastral, d.mes_situacao_cadastral) == ("0", "")
    assert d.cnae_fiscal_principal == 111301 and d.desc_cnae_principal == "Cultivo de arroz"
    assert rows[(4, 1, 70)].capital_social is None
    assert str(rows[(1, 1, 10)].capital_social) == "1000.50"


def test_bridge_semantics(spark, refreshed):
    _, wh, _ = refreshed
    bridge = refresh.Warehouse(spark, wh).read(refresh.TRUSTED_DATABASE, "dm_cnpj_por_cnae")
    got = {}
    for r in bridge.collect():
        got.setdefault((r.cnpj_basico, r.cnpj_ordem, r.cnpj_dv), set()).add(r.cnae)
    assert got == golden.BRIDGE


def test_resume_keeps_finished_tables_and_rerun_is_identical(spark, refreshed, tmp_path):
    raw, _, counts = refreshed
    wh = str(tmp_path / "wh")
    refresh.snapshot_refresh(spark, raw, warehouse=wh, tables=["empresa", "estabelecimento"])
    w = refresh.Warehouse(spark, wh)
    before = w.manifest(refresh.STAGE_DATABASE, "empresa")["version"]
    # A version folder left by a stopped writer, with no manifest.
    spark.createDataFrame([(1, "x")], "codigo bigint, descricao string").write.parquet(
        os.path.join(wh, refresh.STAGE_DATABASE, "cnae", "v-stopped")
    )
    resumed = {r.tabela: r.linhas for r in refresh.resume_refresh(spark, raw, warehouse=wh).collect()}
    assert resumed == counts
    assert w.manifest(refresh.STAGE_DATABASE, "empresa")["version"] == before
    first = sorted(map(tuple, w.read(refresh.TRUSTED_DATABASE, "dm_cnpj_por_cnae").collect()))
    refresh.snapshot_refresh(spark, raw, warehouse=wh)
    assert sorted(map(tuple, w.read(refresh.TRUSTED_DATABASE, "dm_cnpj_por_cnae").collect())) == first


def test_refresh_validates_before_writing(spark, tmp_path):
    raw = golden.write_register(str(tmp_path / "raw"))
    with pytest.raises(ValueError):
        refresh.snapshot_refresh(spark, raw, stage_database="bad name", warehouse=str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        refresh.ingest_layout(spark, raw, "empresas", warehouse=str(tmp_path / "wh"))
    partial = str(tmp_path / "partial")
    golden._write(partial, "empresa", [(1, "UM", 2062, None, "1,00", 3, None)])
    with pytest.raises(FileNotFoundError):
        refresh.snapshot_refresh(spark, partial, warehouse=str(tmp_path / "wh2"))
    assert not os.path.exists(str(tmp_path / "wh2"))


def test_materialize_by_name_from_catalog(spark, refreshed, tmp_path):
    _, wh, _ = refreshed
    with pytest.raises(ValueError):
        refresh.materialize(spark, "dm_unknown", warehouse=str(tmp_path))
    stage = str(tmp_path / "stage")
    w = refresh.Warehouse(spark, wh)
    for name in refresh.LAYOUTS:
        w.read(refresh.STAGE_DATABASE, name).write.parquet(f"{stage}/{name}.parquet")
    counts = {r.tabela: r.linhas for r in refresh.trusted_refresh(spark, stage, warehouse=str(tmp_path / "wh"), stage_database="golden_stage").collect()}
    assert counts == {"dm_empresa": 9, "dm_cnpj_por_cnae": 11}
    assert spark.table("golden_stage.empresa").count() == 5


def test_models_follow_their_inputs(spark, refreshed, tmp_path):
    _, first, _ = refreshed
    stage, wh = refresh.Warehouse(spark, str(tmp_path / "stage")), str(tmp_path / "wh")
    for name in refresh.LAYOUTS:
        stage.publish(refresh.Warehouse(spark, first).read(refresh.STAGE_DATABASE, name), "followed_stage", name, "first")

    def versions_after(name: str) -> dict:
        refresh.materialize(spark, name, "followed_stage", "followed", wh, "followed_reports")
        folders = [("followed", x) for x in refresh.TRUSTED] + [("followed_reports", "report_active_industries")]
        return {x: m and m["version"] for db, x in folders for m in [refresh.Warehouse(spark, wh).manifest(db, x)]}

    before = versions_after("report_active_industries")
    assert None not in before.values() and versions_after("report_active_industries") == before

    cnae = stage.read("followed_stage", "cnae")
    stage.publish(cnae.where("codigo <> 111301"), "followed_stage", "cnae", "second")
    after = versions_after("dm_cnpj_por_cnae")
    assert [x for x in after if after[x] != before[x]] == list(refresh.TRUSTED)
    assert spark.table("followed.dm_cnpj_por_cnae").where("cnae = '111301'").count() == 0
    assert spark.table("followed.dm_empresa").where("desc_cnae_principal = 'Cultivo de arroz'").count() == 0
    latest = versions_after("report_active_industries")
    assert [x for x in latest if latest[x] != after[x]] == ["report_active_industries"]


def test_command_line_refresh_and_model(spark, tmp_path, capsys):
    from registro.__main__ import main

    raw = golden.write_register(str(tmp_path / "raw"))
    wh = str(tmp_path / "wh")
    main(["refresh", raw, "--warehouse", wh])
    assert "dm_cnpj_por_cnae" in capsys.readouterr().out
    main(["model", "dm_empresa", "--warehouse", wh])
    assert capsys.readouterr().out.strip() == "dm_empresa\t9"
    with pytest.raises(ValueError):
        main(["ingest", "not_a_layout", raw, "--warehouse", wh])
