"""An index from the words of activity descriptions to the sites that have such an activity.

Sites are numbered, and each activity code has a bitmap of its sites' numbers, in pieces of
32,768.  A word selects a few codes, so its sites are a union of bitmaps, and no description
and no list of codes is searched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions.text import fold_accents, normalise_literal
from registro.operators.activities import TOKENS_SQL, site_codes
from registro.schemas import KEY


def description_words(cnae: DataFrame) -> DataFrame:
    """Rows (palavra, codigo) for every word of the descriptions and each code that it
    selects: those with the word anywhere in their description, inside longer words too.

    A word has letters only, so it can only lie within one word: all parts of each word are
    looked up among the words, instead of comparing every word with every description."""
    letters = F.regexp_extract_all(F.lower(fold_accents(F.col("descricao"))), F.lit(r"(\p{L}+)"), F.lit(1))
    words = cnae.select("codigo", F.explode(letters).alias("_word")).distinct()
    known = words.select(F.col("_word").alias("palavra")).distinct()
    every = known.withColumnRenamed("palavra", "_word")
    start = every.select("_word", F.explode(F.sequence(F.lit(1), F.length("_word"))).alias("_at"))
    parts = start.select("_word", "_at", F.explode(F.sequence(F.lit(1), F.length("_word") - F.col("_at") + 1)).alias("_n"))
    parts = parts.select("_word", F.substring("_word", F.col("_at"), F.col("_n")).alias("palavra")).distinct()
    return parts.join(known, "palavra").join(words, "_word").select("palavra", "codigo").distinct()


def numbered_sites(sites: DataFrame) -> DataFrame:
    """Every site with an activity: its number, KEY, codes and primary codes.  To be saved at
    once, since another run may number them differently."""
    codes = site_codes(sites).groupBy(*KEY).agg(
        F.collect_list("codigo").alias("codigos"), F.collect_list(F.when(F.col("principal"), F.col("codigo"))).alias("principais")
    )
    return codes.select(F.monotonically_increasing_id().alias("numero"), "*")


def code_bitmaps(numbered: DataFrame) -> DataFrame:
    """Rows (codigo, parte, sites, principais): which sites of a piece have the code, and which
    have it as their primary one."""
    place = F.expr("bitmap_bit_position(numero)")
    postings = numbered.select("numero", F.explode("codigos").alias("codigo"), "principais")
    postings = postings.select(
        "codigo", F.expr("bitmap_bucket_number(numero)").alias("parte"), place.alias("_all"), F.when(F.array_contains("principais", F.col("codigo")), place).alias("_primary")
    )
    return postings.groupBy("codigo", "parte").agg(
        F.bitmap_construct_agg("_all").alias("sites"), F.bitmap_construct_agg("_primary").alias("principais")
    )


def _united(words: DataFrame, bitmaps: DataFrame) -> DataFrame:
    return words.join(bitmaps, "codigo").groupBy("palavra", "parte").agg(F.bitmap_or_agg("sites").alias("sites"), F.bitmap_or_agg("principais").alias("principais"))


def keyword_counts(words: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """For each word the codes that it selects, and the sites that have one of them at all and
    as their primary activity."""
    found = _united(words, bitmaps).groupBy("palavra")
    found = found.agg(F.sum(F.bitmap_count("sites")).alias("sites"), F.sum(F.bitmap_count("principais")).alias("principais"))
    codes = words.groupBy("palavra").agg(F.count(F.lit(1)).alias("codigos"))
    return codes.join(found, "palavra", "left").fillna(0, ["sites", "principais"])


def _has_bit(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), place % 8)).cast("int") % 2 == 1


def sites_of_word(words: DataFrame, bitmaps: DataFrame, numbered: DataFrame, palavra: str) -> DataFrame:
    """KEYs of the sites that a word selects."""
    chosen = _united(words.where(F.col("palavra") == normalise_literal(palavra)), bitmaps).select("parte", "sites")
    placed = numbered.select(*KEY, F.expr("bitmap_bucket_number(numero)").alias("parte"), F.expr("bitmap_bit_position(numero)").alias("_place"))
    return placed.join(chosen, "parte").where(_has_bit(F.col("sites"), F.col("_place"))).select(*KEY)


# Reference SQL (DuckDB dialect) over the stage tables registered as views.
ACTIVITY_KEYWORD_INDEX_SQL = TOKENS_SQL + """
, folded AS (SELECT codigo, lower(strip_accents(descricao)) AS d FROM cnae)
, words AS (SELECT DISTINCT unnest(regexp_extract_all(d, '\\p{L}+')) AS palavra FROM folded)
, chosen AS (SELECT DISTINCT palavra, codigo FROM words JOIN folded ON contains(d, palavra))
, counted AS (
    SELECT palavra, count(DISTINCT (cnpj_basico, cnpj_ordem, cnpj_dv)) AS sites,
           count(DISTINCT (cnpj_basico, cnpj_ordem, cnpj_dv)) FILTER (principal) AS principais
    FROM chosen JOIN c USING (codigo) GROUP BY 1
)
SELECT palavra, count(*) AS codigos, coalesce(any_value(sites), 0) AS sites, coalesce(any_value(principais), 0) AS principais
FROM chosen LEFT JOIN counted USING (palavra) GROUP BY 1
"""
