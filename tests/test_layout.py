from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from registro.operators.layout import files_by_month, interleaved
from registro.plans.trusted_jobs import PERIOD_COLUMNS, build_dm_empresa_por_periodo, wide_from_stage
from registro.sources.register import Register


def test_bits_are_taken_in_turns(spark):
    ranks = [(0, 0, 0), (1, 0, 0), (0, 0, 1), (5, 3, 6), (255, 255, 255)]
    found = spark.createDataFrame(ranks, "a int, b int, c int").select("a", "b", "c", interleaved([F.col(x) for x in "abc"]).alias("z"))
    for a, b, c, z in found.collect():
        assert z == int("".join(x + y + w for x, y, w in zip(f"{a:08b}", f"{b:08b}", f"{c:08b}")), 2)


@pytest.fixture(scope="module")
def stored(spark, medium, tmp_path_factory):
    return build_dm_empresa_por_periodo(spark, medium, "layout_test", str(tmp_path_factory.mktemp("layout")), rows_in_a_file=200)


def test_a_month_reads_few_files(stored):
    found = {(r.coluna, r.ano_mes): r for r in files_by_month(stored, PERIOD_COLUMNS[:2]).collect()}
    # The same from the statistics in the files, which Parquet readers go by.
    spans, rows = defaultdict(list), Counter()
    for file in stored.inputFiles():
        table = pq.read_table(file.removeprefix("file:"), columns=PERIOD_COLUMNS[:2])
        for name in PERIOD_COLUMNS[:2]:
            months = [x // 100 for x in table[name].to_pylist() if x is not None]
            rows.update((name, m) for m in months)
            if months:
                spans[name].append((min(months), max(months)))
    assert {k: r.linhas for k, r in found.items()} == rows
    for (name, month), r in found.items():
        assert r.arquivos == len(spans[name])
        assert r.arquivos_lidos == sum(low <= month <= high for low, high in spans[name])
    for name in PERIOD_COLUMNS[:2]:
        of_column = [r for (x, _), r in found.items() if x == name]
        share = sum(r.arquivos_lidos * r.linhas for r in of_column) / sum(r.arquivos * r.linhas for r in of_column)
        assert share < 0.4


def test_nulls_and_repeated_rows(spark, odd, tmp_path):
    laid_out = build_dm_empresa_por_periodo(spark, odd, "layout_odd", str(tmp_path))
    assert Counter(map(tuple, laid_out.collect())) == Counter(map(tuple, wide_from_stage(Register(spark, odd)).collect()))
