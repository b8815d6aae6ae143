import re
from collections import Counter

import pytest
from registro.operators import quality as Q
from registro.plans import quality_jobs
from tests.test_plans import plan_of


def test_check_digits_are_compiled(spark, small):
    """The JVM only interprets generated methods of more than 8000 bytes."""
    found = quality_jobs.cnpj_check_digit_validation(spark, small)
    found.collect()
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(found, "codegen"))
    assert sizes and max(map(int, sizes)) <= 8000


def test_check_digits_of_odd_keys(spark):
    """Parts that are missing, negative or too long have no expected digits and are listed once."""
    rows = [(11222333, 1, 81), (11222333, 1, 80), (11222333, 1, 80), (11222333, 1, None), (None, 1, 1), (1, None, 1), (100000000, 1, 1), (1, 10000, 1), (-1, 1, 1), (1, -1, 1), (1, 1, -1)]
    found = Q.cnpj_check_digit_validation(spark.createDataFrame(rows, "cnpj_basico long, cnpj_ordem long, cnpj_dv long"))
    assert Counter(map(tuple, found.collect())) == Counter([(11222333, 1, 80, 81), *((*row, None) for row in rows[3:])])
