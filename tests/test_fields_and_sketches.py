import duckdb
import pytest

from registro.operators import fields as FD
from registro.plans import quality_jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("site_date_parts", FD.SITE_DATE_PARTS_SQL),
    ("site_regime_label", FD.SITE_REGIME_LABEL_SQL),
    ("format_site_address", FD.FORMAT_SITE_ADDRESS_SQL),
    ("normalize_phones", FD.NORMALIZE_PHONES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_derivations_match_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert assert_same_rows(getattr(quality_jobs, name)(spark, root), duck(root), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in quality_jobs.approx_distinct_companies_by_municipio(spark, root).collect()}
    exact = dict(
        duck(root)
        .execute("SELECT municipio, count(DISTINCT cnpj_basico) FROM estabelecimento GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_activities_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in quality_jobs.approx_top_activities(spark, root).collect()}
    con = duck(root)
    counts = dict(
        con.execute(
            "SELECT cnae_fiscal_principal, count(*) FROM estabelecimento "
            "WHERE cnae_fiscal_principal IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for code, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert code in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = quality_jobs.approx_capital_quantiles(spark, root).collect()
    values = {}
    rows = quality_jobs.parse_capital(spark, root).join(
        spark.read.parquet(f"{root}/empresa.parquet").select("cnpj_basico", "porte_empresa"), "cnpj_basico"
    )
    for porte, cap in rows.where("capital IS NOT NULL").select("porte_empresa", "capital").collect():
        values.setdefault(porte, []).append(float(cap))
    assert {(r.porte_empresa, r.q) for r in got} == {(p, q) for p in values for q in (0.5, 0.9, 0.99)}
    for r in got:
        vs = sorted(values[r.porte_empresa])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.valor]
        # A rank is a whole number, so a small group may have no rank within
        # 0.01 of q; one position of slack covers that.
        assert ranks and min(abs(rk / n - r.q) for rk in ranks) <= 0.01 + 1 / n
