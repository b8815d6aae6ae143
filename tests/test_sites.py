import pytest

from registro.operators import lifetimes
from registro.operators import sites as S
from registro.plans import site_jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("active_stock_by_municipio", S.ACTIVE_STOCK_BY_MUNICIPIO_SQL),
    ("activity_ranking_by_uf", S.ACTIVITY_RANKING_BY_UF_SQL),
    ("sector_share_by_uf", S.SECTOR_SHARE_BY_UF_SQL),
    ("branch_network_by_uf", S.BRANCH_NETWORK_BY_UF_SQL),
    ("cohort_survival_by_year", S.COHORT_SURVIVAL_BY_YEAR_SQL),
    ("openings_by_month_uf", S.OPENINGS_BY_MONTH_UF_SQL),
    ("closures_by_month_uf", S.CLOSURES_BY_MONTH_UF_SQL),
    ("net_openings_monthly", S.NET_OPENINGS_MONTHLY_SQL),
    ("yoy_openings_by_uf", S.YOY_OPENINGS_BY_UF_SQL),
    ("sites_abroad_by_country", S.SITES_ABROAD_BY_COUNTRY_SQL),
    ("sites_per_company_distribution", S.SITES_PER_COMPANY_DISTRIBUTION_SQL),
    ("largest_companies_by_sites", S.LARGEST_COMPANIES_BY_SITES_SQL),
    ("chain_expansion_by_year", S.CHAIN_EXPANSION_BY_YEAR_SQL),
    ("openings_by_legal_form_year", S.OPENINGS_BY_LEGAL_FORM_YEAR_SQL),
    ("time_to_closure_by_division", S.TIME_TO_CLOSURE_BY_DIVISION_SQL),
    ("mei_sites_by_activity", S.MEI_SITES_BY_ACTIVITY_SQL),
    ("contact_email_domains", S.CONTACT_EMAIL_DOMAINS_SQL),
    ("closure_reasons_by_year", S.CLOSURE_REASONS_BY_YEAR_SQL),
    ("special_status_by_year", S.SPECIAL_STATUS_BY_YEAR_SQL),
    ("regime_share_by_uf", S.REGIME_SHARE_BY_UF_SQL),
    ("site_survival_curves", lifetimes.SITE_SURVIVAL_CURVES_SQL),
    ("registration_bursts", lifetimes.REGISTRATION_BURSTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_analytics_match_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    n = assert_same_rows(getattr(site_jobs, name)(spark, root), duck(root), sql)
    if folder == "sf0.01":
        assert n > 0
