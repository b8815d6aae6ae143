"""Graph, sampling and learning jobs over the stage tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registro.operators import graph, learning, sampling
from registro.sources.register import Register


def shared_contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.shared_contact_clusters(Register(spark, root).estabelecimento)


def stratified_site_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_site_sample(Register(spark, root).estabelecimento)


def closure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return learning.closure_risk_model(r.estabelecimento, r.empresa, r.simples_mei)


def activity_division_from_name(spark: SparkSession, root: str) -> DataFrame:
    return learning.activity_division_from_name(Register(spark, root).estabelecimento)
