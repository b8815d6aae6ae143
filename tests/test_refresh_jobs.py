from pyspark.sql import functions as F

from registro.plans import refresh, trusted_jobs


def test_run_all_reports_matches_the_reports(spark, medium, tmp_path):
    summary = {r.relatorio: (r.linhas, r.total) for r in refresh.run_all_reports(spark, medium, warehouse=str(tmp_path)).collect()}
    assert list(summary) == [name for name, _ in refresh.REPORTS]
    for name, measure in refresh.REPORTS:
        df = getattr(trusted_jobs, name)(spark, medium)
        rows = df.count()
        total = df.agg(F.sum(measure)).first()[0] if measure else None
        assert summary[name] == (rows, total), name
        saved = spark.table(f"{refresh.REPORTS_DATABASE}.{name}")
        assert saved.count() == rows


def test_adhoc_sql_default_counts_companies_by_state(spark, small):
    towns = {}
    for site in spark.read.parquet(f"{small}/estabelecimento.parquet").join(
        spark.read.parquet(f"{small}/empresa.parquet").select("cnpj_basico"), "cnpj_basico"
    ).where("uf is not null").collect():
        towns.setdefault((site.uf, site.cnpj_basico), set()).add(site.municipio)
    states = sorted({uf for uf, _ in towns})
    several = lambda uf: [len(found - {None}) > 1 for (state, _), found in towns.items() if state == uf]
    expected = [(uf, len(several(uf)), sum(several(uf))) for uf in states]
    assert [tuple(x) for x in refresh.adhoc_sql_over_trusted(spark, small).collect()] == expected


def test_adhoc_sql_sees_the_trusted_tables(spark, medium, tmp_path):
    custom = refresh.adhoc_sql_over_trusted(
        spark, medium, "SELECT count(*) AS n FROM dm_cnpj_por_cnae", warehouse=str(tmp_path)
    )
    assert custom.first().n > 0
