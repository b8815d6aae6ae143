"""Physical plans of the analytics jobs: no cartesian product, no Python
evaluation, filters reaching the Parquet scan, lookups broadcast."""

import contextlib
import inspect
import io

import pytest

from registro.plans import quality_jobs, site_jobs, trusted_jobs
from registro.sources.register import Register

READ_ONLY_JOBS = [
    (module, name)
    for module in (site_jobs, quality_jobs, trusted_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and not name.startswith("build_")
]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("module,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_no_cartesian_product_or_python(spark, medium, module, name):
    plan = plan_of(getattr(module, name)(spark, medium))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_report_filters_reach_the_scan_and_lookups_broadcast(spark, medium):
    plan = plan_of(trusted_jobs.report_new_registrations(spark, medium))
    assert "GreaterThanOrEqual(dt_inicio_atividade,20100101)" in plan
    assert "LessThanOrEqual(dt_inicio_atividade,20210831)" in plan
    assert "EqualTo(situacao_cadastral,2)" in plan
    assert "BroadcastHashJoin" in plan
    scan = plan[plan.index("estabelecimento.parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "logradouro" not in read_schema and "correio_eletronico" not in read_schema


def test_site_counts_read_only_the_columns_they_use(spark, medium):
    plan = plan_of(site_jobs.openings_by_month_uf(spark, medium))
    read_schema = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert read_schema == (
        "ReadSchema: struct<cnpj_basico:bigint,cnpj_ordem:bigint,cnpj_dv:bigint,"
        "dt_inicio_atividade:bigint,uf:string>"
    )


def test_wide_table_reads_the_sites_twice(spark, medium):
    wide = trusted_jobs.wide_from_stage(Register(spark, medium))
    wide.collect()
    plan = wide._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "cnpj_basico" in line]
    by_root = [line for line in scans if "/estabelecimento.parquet" in line or "cnpj_ordem" in line]
    assert len(by_root) <= 2
    assert "ReusedExchange [cnpj_basico" in plan
