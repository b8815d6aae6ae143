from collections import Counter

from pyspark.sql import functions as F

from registro.plans.company_buckets import CompanyBuckets
from registro.plans.trusted_jobs import wide_from_stage
from registro.schemas import LOOKUPS
from registro.sources.register import Register
from tests.test_plans import plan_of


def test_joined_where_they_lie(spark, small):
    reg = Register(spark, small)
    stored = CompanyBuckets(spark, small, heavy_rows=5, rows_in_a_bucket=300)
    assert stored.heavy.count() > 0
    assert Counter(map(tuple, stored.wide().collect())) == Counter(map(tuple, wide_from_stage(reg).collect()))

    # As with large tables, which aren't broadcast; only the code lists are.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookups = {name: F.broadcast(reg.table(name)) for name in LOOKUPS}
    plan = plan_of(stored.ordinary(lookups))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") >= 3 and "hashpartitioning" not in plan
    stored.drop()
    assert not any(spark.catalog.tableExists(name) for name in stored.names.values())


def test_year_filters_reach_the_scan(spark, small):
    from registro.plans import trusted_jobs

    for report in (trusted_jobs.report_capital_by_activity, trusted_jobs.report_capital_by_legal_form):
        assert "GreaterThanOrEqual(dt_inicio_atividade,20200000)" in plan_of(report(spark, small))
