import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from registro.operators import learning, sampling
from registro.schemas import KEY


def test_stratified_sample_sizes_and_membership(spark, small):
    sites = spark.read.parquet(os.path.join(small, "estabelecimento.parquet"))
    sample = sampling.stratified_site_sample(sites, n=7).collect()
    population = {}
    for r in sites.select("uf", *KEY).distinct().collect():
        population.setdefault(r.uf, set()).add(tuple(r[k] for k in KEY))
    drawn = {}
    for r in sample:
        drawn.setdefault(r.uf, []).append(tuple(r[k] for k in KEY))
    assert set(drawn) == set(population)
    for uf, keys in drawn.items():
        assert len(keys) == len(set(keys)) == min(7, len(population[uf]))
        assert set(keys) <= population[uf]


def test_closure_model_quality_on_held_out_roots(spark, medium):
    tables = {t: spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ["estabelecimento", "empresa", "simples_mei"]}
    scored = learning.closure_risk_model(tables["estabelecimento"], tables["empresa"], tables["simples_mei"]).cache()
    assert scored.where(F.pmod("cnpj_basico", F.lit(10)) != 0).count() == 0
    assert scored.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="rotulo").evaluate(scored)
    assert auc >= 0.65


def test_division_model_quality_on_held_out_roots(spark, medium):
    sites = spark.read.parquet(os.path.join(medium, "estabelecimento.parquet"))
    predicted = learning.activity_division_from_name(sites).cache()
    total = predicted.count()
    assert total > 0 and predicted.where(F.pmod("cnpj_basico", F.lit(10)) != 0).count() == 0
    assert predicted.where("previsto = real").count() / total >= 0.22
