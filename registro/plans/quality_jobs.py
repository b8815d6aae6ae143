"""Row derivations, quality checks, activity codes, company analytics and
sketches as jobs over the stage tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registro.operators import activities as A
from registro.operators import companies as C
from registro.operators import fields as FD
from registro.operators import quality as Q
from registro.operators import sketches as SK
from registro.sources.register import Register


def site_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return FD.site_date_parts(Register(spark, root).estabelecimento)


def site_regime_label(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return FD.site_regime_label(r.estabelecimento, r.simples_mei)


def format_site_address(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return FD.format_site_address(r.estabelecimento, r.municipio)


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return FD.normalize_phones(Register(spark, root).estabelecimento)


def parse_capital(spark: SparkSession, root: str) -> DataFrame:
    return FD.parse_capital(Register(spark, root).empresa)


def bad_capital_values(spark: SparkSession, root: str) -> DataFrame:
    return FD.bad_capital_values(Register(spark, root).empresa)


def orphan_sites(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return Q.orphan_sites(r.estabelecimento, r.empresa)


def companies_without_sites(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return Q.companies_without_sites(r.empresa, r.estabelecimento)


def lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return Q.lookup_misses(r.estabelecimento, r.empresa, r.cnae, r.municipio, r.pais, r.natureza_juridica)


def invalid_dates_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.invalid_dates_report(Register(spark, root).estabelecimento)


def cnpj_check_digit_validation(spark: SparkSession, root: str) -> DataFrame:
    return Q.cnpj_check_digit_validation(Register(spark, root).estabelecimento)


def matriz_filial_consistency(spark: SparkSession, root: str) -> DataFrame:
    return Q.matriz_filial_consistency(Register(spark, root).estabelecimento)


def namesake_municipalities(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return Q.namesake_municipalities(r.municipio, r.estabelecimento)


def duplicate_site_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_site_keys(Register(spark, root).estabelecimento)


def regime_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.regime_conflicts(Register(spark, root).simples_mei)


def explode_activity_codes(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return A.explode_activity_codes(r.estabelecimento, r.cnae)


def sector_keyword_sites(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return A.sector_keyword_sites(r.estabelecimento, r.cnae)


def activity_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.activity_cooccurrence_pairs(Register(spark, root).estabelecimento)


def capital_by_size_class(spark: SparkSession, root: str) -> DataFrame:
    return C.capital_by_size_class(Register(spark, root).empresa)


def approx_capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_capital_quantiles(Register(spark, root).empresa)


def company_name_search(spark: SparkSession, root: str) -> DataFrame:
    return C.company_name_search(Register(spark, root).empresa)


def near_duplicate_company_names(spark: SparkSession, root: str) -> DataFrame:
    return C.near_duplicate_company_names(Register(spark, root).empresa)


def regime_transitions_by_size(spark: SparkSession, root: str) -> DataFrame:
    r = Register(spark, root)
    return C.regime_transitions_by_size(r.simples_mei, r.empresa)


def regime_as_of_date(spark: SparkSession, root: str) -> DataFrame:
    return C.regime_as_of_date(Register(spark, root).simples_mei)


def regime_monthly_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    return C.regime_monthly_entries_exits(Register(spark, root).simples_mei)


def approx_distinct_companies_by_municipio(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_distinct_companies_by_municipio(Register(spark, root).estabelecimento)


def approx_top_activities(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_top_activities(Register(spark, root).estabelecimento)
