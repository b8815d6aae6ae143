import pytest
from pyspark.sql import functions as F

from registro.operators.skew import broadcast_if_small, heavy_keys, salted_join
from registro.operators.trusted import wide_table
from registro.plans import trusted_jobs
from registro.sources.register import Register


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join_on_a_hot_key(spark, how):
    # One key holds most rows of the large side; key 3 has no match.
    large = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit(1)).when(F.col("id") < 2900, F.lit(2)).otherwise(F.lit(3)).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "z")], "k int, s string")
    plain = large.join(small, "k", how)
    salted = salted_join(large, small, ["k"], ["v"], how=how, buckets=8, min_rows=100)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.select(*salted.columns).collect()), key=str)
    assert {r.k for r in heavy_keys(large, ["k"], 101).collect()} == {1, 2}
    # However many keys tie, all of them are split.
    ties = spark.range(0, 60_000).select((F.col("id") % 12_000).alias("k"))
    assert heavy_keys(ties, ["k"], 5).count() == 12_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_table_with_every_root_salted(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    r = Register(spark, root)
    wide = wide_table(
        r.empresa, r.estabelecimento, r.simples_mei, r.cnae, r.municipio, r.natureza_juridica, r.pais,
        salt_buckets=4, heavy_root_rows=2,
    )
    plain = trusted_jobs.wide_from_stage(r)
    assert wide.count() == plain.count() and wide.exceptAll(plain).isEmpty()


def test_broadcast_if_small_checks_size(spark):
    small = broadcast_if_small(spark.range(10), max_rows=10)
    big = broadcast_if_small(spark.range(11), max_rows=10)
    assert small.count() == 10 and big.count() == 11
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()


def test_row_position_separates_exact_copies(spark, tmp_path):
    from registro.operators.skew import ROW, with_row_position

    path = str(tmp_path / "copies")
    spark.range(0, 1000).select(F.lit(7).alias("k"), F.lit("same").alias("v")).repartition(3).write.parquet(path)
    copies = spark.read.parquet(path)
    positions = with_row_position(copies)
    assert positions.select(ROW).distinct().count() == 1000
    # Recomputing gives the same positions.
    assert positions.select(ROW).exceptAll(with_row_position(spark.read.parquet(path)).select(ROW)).count() == 0
    # Copies spread over every bucket of a salted join and all still match.
    small = spark.createDataFrame([(7, "x")], "k int, s string")
    joined = salted_join(positions, small, ["k"], ["v", ROW], buckets=8, min_rows=10)
    assert joined.count() == 1000
    assert with_row_position(spark.createDataFrame([(1, "a")], "k int, v string")).count() == 1


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_salted_semi_and_anti_joins(spark, how):
    large = spark.range(0, 2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "a"), (0, "b"), (2, "c")], "k long, s string")
    plain = sorted(map(tuple, large.join(small, "k", how).collect()))
    salted = sorted(map(tuple, salted_join(large, small, ["k"], ["v"], how=how, buckets=8, min_rows=100).collect()))
    assert salted == plain
