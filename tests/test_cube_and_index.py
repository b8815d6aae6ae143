import pytest
from registro.operators.activities import sector_keyword_sites
from registro.operators.keyword_index import ACTIVITY_KEYWORD_INDEX_SQL
from registro.plans import trusted_jobs
from registro.sources.register import Register
from tests.oracle import assert_same_rows, duck


def test_cube_has_the_report_of_small_companies(spark, medium):
    cube = trusted_jobs.capital_cube(spark, medium).where("nivel = 4 and ano = '2020' and porte_empresa = 3")
    report = trusted_jobs.report_capital_by_legal_form(spark, medium)
    want = {(x.natureza_juridica, x.media_capital_social) for x in report.collect()}
    assert {(x.natureza_juridica, x.media) for x in cube.collect()} == want and want


@pytest.mark.parametrize("place", ["medium", "odd"])
def test_keyword_index_against_sql(spark, request, place):
    root = request.getfixturevalue(place)
    assert assert_same_rows(trusted_jobs.activity_keyword_index(spark, root), duck(root), ACTIVITY_KEYWORD_INDEX_SQL) > 100


def test_indexed_sites_as_by_searching_descriptions(spark, small, tmp_path):
    index = trusted_jobs.activity_keyword_index(spark, small, str(tmp_path))
    counts = {x.palavra: x.sites for x in index.collect()}
    reg = Register(spark, small)
    for word in ("fabrica", "Comércio", "de"):
        found = trusted_jobs.indexed_sites(spark, str(tmp_path), word)
        want = {tuple(x) for x in sector_keyword_sites(reg.estabelecimento, reg.cnae, [word]).collect()}
        rows = [tuple(x) for x in found.collect()]
        assert set(rows) == want and len(rows) == len(want) > 0
        assert counts.get({"Comércio": "comercio"}.get(word, word)) in (None, len(want))
    assert trusted_jobs.indexed_sites(spark, str(tmp_path), "nenhuma").count() == 0
