"""Spark jobs over a national company register (CNPJ).

Stage tables hold the register as delivered (companies, sites, tax-regime
options and four code lookups).  The trusted layer denormalises them into a
wide site table and a site-to-activity bridge, and the reports and quality
checks read either layer.  Every job is a DataFrame plan: the work runs on the
executors, partitioned and shuffled by Spark.
"""

from registro.schemas import KEY, LAYOUTS

__all__ = ["KEY", "LAYOUTS"]
