"""Site analytics jobs: each reads the stage tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registro.operators import lifetimes
from registro.operators import sites as S
from registro.sources.register import Register


def active_stock_by_municipio(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.active_stock_by_municipio(r.estabelecimento, r.municipio)


def activity_ranking_by_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.activity_ranking_by_uf(Register(spark, root).estabelecimento)


def sector_share_by_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.sector_share_by_uf(Register(spark, root).estabelecimento)


def branch_network_by_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.branch_network_by_uf(Register(spark, root).estabelecimento)


def cohort_survival_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.cohort_survival_by_year(Register(spark, root).estabelecimento)


def openings_by_month_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.openings_by_month_uf(Register(spark, root).estabelecimento)


def closures_by_month_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.closures_by_month_uf(Register(spark, root).estabelecimento)


def net_openings_monthly(spark: SparkSession, root: str) -> DataFrame:
    return S.net_openings_monthly(Register(spark, root).estabelecimento)


def yoy_openings_by_uf(spark: SparkSession, root: str) -> DataFrame:
    return S.yoy_openings_by_uf(Register(spark, root).estabelecimento)


def sites_abroad_by_country(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.sites_abroad_by_country(r.estabelecimento, r.pais)


def sites_per_company_distribution(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.sites_per_company_distribution(r.empresa, r.estabelecimento)


def largest_companies_by_sites(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.largest_companies_by_sites(r.empresa, r.estabelecimento)


def chain_expansion_by_year(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.chain_expansion_by_year(r.estabelecimento, r.empresa)


def openings_by_legal_form_year(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.openings_by_legal_form_year(r.estabelecimento, r.empresa, r.natureza_juridica)


def time_to_closure_by_division(spark: SparkSession, root: str) -> DataFrame:
    return S.time_to_closure_by_division(Register(spark, root).estabelecimento)


def mei_sites_by_activity(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.mei_sites_by_activity(r.estabelecimento, r.simples_mei, r.cnae)


def contact_email_domains(spark: SparkSession, root: str) -> DataFrame:
    return S.contact_email_domains(Register(spark, root).estabelecimento)


def closure_reasons_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.closure_reasons_by_year(Register(spark, root).estabelecimento)


def special_status_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.special_status_by_year(Register(spark, root).estabelecimento)


def regime_share_by_uf(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return S.regime_share_by_uf(r.estabelecimento, r.simples_mei)


def site_survival_curves(spark: SparkSession, root: str, corte: int = 20210831) -> DataFrame:
    return lifetimes.site_survival_curves(Register(spark, root).estabelecimento, corte)


def registration_bursts(spark: SparkSession, root: str, janela: int = 30) -> DataFrame:
    return lifetimes.registration_bursts(Register(spark, root).estabelecimento, janela)
