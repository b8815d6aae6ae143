"""Finding companies by names that may be misspelt by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.functions.text import normalise
from registro.operators.skew import has_at_most, marked, salted_join
from registro.sources.storage import shared_folder


def _with_forms(names: DataFrame, name: str) -> DataFrame:
    """Each row once for its name as it is and once for the name without each of its
    characters, as a hash.  Names that one edit turns into each other share one of these."""
    at, whole = F.col("_at"), F.col(name)
    shorter = F.concat(F.substring(whole, F.lit(1), at - 1), F.substring(whole, at + 1, F.length(whole)))
    exploded = names.select("*", F.explode(F.sequence(F.lit(0), F.length(whole))).alias("_at"))
    return exploded.withColumn("_form", F.xxhash64(F.when(at == 0, whole).otherwise(shorter))).drop("_at")


def match_names(entries: DataFrame, empresa: DataFrame, spread_by: list[str], broadcast_forms: int = 100_000) -> DataFrame:
    """Adds to ``entries`` (nome, already normalised, ...) how many companies have that name or
    one that differs by one character (candidatas), the smallest distance among them
    (distancia, 0 or 1) and the smallest root at it (cnpj_basico); 0 and NULLs without any.

    Equal names are compared once.  The list's forms are broadcast if they are at most
    ``broadcast_forms``, and companies then stay where they are; with a longer list, only
    companies that seem to have one of its forms move.  ``spread_by`` are columns that tell
    entries of one name apart."""
    shared_folder(entries.sparkSession)
    companies = (
        empresa.select(normalise(F.col("razao_social")).alias("_name"), "cnpj_basico")
        .where(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.count_distinct("cnpj_basico").alias("_companies"), F.min("cnpj_basico").alias("_root"))
    )
    forms = _with_forms(entries.select("nome").where(F.col("nome").isNotNull()).distinct(), "nome").checkpoint()
    written = _with_forms(companies, "_name")
    if has_at_most(forms, broadcast_forms):
        forms = F.broadcast(forms)
    else:
        written = marked(written, forms, "_form").where("_marked").drop("_marked")
        forms = forms.hint("merge")
    pairs = (
        written.join(forms, "_form")
        .withColumn("_distance", F.levenshtein("nome", "_name"))
        .where(F.col("_distance") <= 1)
        .select("nome", "_name", "_distance", "_companies", "_root")
        .distinct()
    )
    found = pairs.groupBy("nome").agg(F.sum("_companies").alias("_n"), F.min(F.struct("_distance", "_root")).alias("_best"))
    return salted_join(entries, found, ["nome"], spread_by, how="left", shuffled=True).select(
        *entries.columns,
        F.coalesce("_n", F.lit(0)).alias("candidatas"),
        F.col("_best._distance").alias("distancia"),
        F.col("_best._root").alias("cnpj_basico"),
    )
