import os

from pyspark.sql import functions as F

from registro.operators import delivery as D
from registro.schemas import KEY
from registro.streaming import delivery_stream as S


def _run_in_two_parts(spark, medium, tmp_path, start):
    lines = spark.read.parquet(os.path.join(medium, "remessa_linha.parquet"))
    bucket = F.pmod(F.xxhash64("arquivo", "linha"), F.lit(3))
    source, out, ckpt = (str(tmp_path / p) for p in ("source", "out", "ckpt"))
    lines.where(bucket == 2).write.parquet(source)
    start(spark, source, out, ckpt).awaitTermination()
    lines.where(bucket != 2).write.mode("append").parquet(source)
    start(spark, source, out, ckpt).awaitTermination()
    # A third run with nothing new must change nothing.
    start(spark, source, out, ckpt).awaitTermination()
    return lines, out


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_is_exactly_once(spark, medium, tmp_path):
    lines, out = _run_in_two_parts(spark, medium, tmp_path, S.start_ingest)
    for layout in ["estabelecimento", "empresa", "cnae"]:
        assert _same(S.read_ingested(spark, out, layout), D.parsed_delivery(lines, layout))


def test_stream_closure_counts_match_batch(spark, medium, tmp_path):
    lines, out = _run_in_two_parts(spark, medium, tmp_path, S.start_closure_counts)
    batch = (
        S.closure_events(lines).distinct().groupBy("uf", "ano_mes").agg(F.count(F.lit(1)).alias("fechamentos"))
    )
    assert _same(S.read_closure_counts(spark, out), batch)


def test_stream_site_merge_matches_batch_merge(spark, medium, tmp_path):
    path = os.path.join(medium, "estabelecimento.parquet")
    start = lambda spark, source, out, checkpoint: S.start_site_merge(spark, source, path, out, checkpoint)
    lines, out = _run_in_two_parts(spark, medium, tmp_path, start)
    stored = spark.read.parquet(path)
    batch = D.upsert(stored, D.winning_rows(lines, "estabelecimento"), KEY)
    assert _same(S.merged_sites(spark, out), batch)
