"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and works on all that the one
before kept.  Stages are saved as Parquet, so a lost executor costs one stage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.language import UNKNOWN, fit_languages, predict_languages
from registro.llm.packing import pack_documents
from registro.llm.secret_scan import create_ledger, redacted, secrets_by_path, update_ledger
from registro.llm.similarity_join import similar_documents, without_ids
from registro.llm.suffix_dedup import remove_repeated_strings
from registro.sources.register import read_table
from registro.sources.storage import new_run_folder, write_parquet

# A language found with this score counts more than the one that a text came with.
SURE = 0.9


def _with_others(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and all other columns in one, which no operator touches."""
    return docs.select("doc_id", "text", F.struct("doc_id", *(x for x in docs.columns if x not in ("doc_id", "text"))).alias("_others"))


def _restored(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed.  If the text is, so is n_chars."""
    if "text" in changed:
        changed["n_chars"] = F.length(changed["text"])
    own = lambda x: F.col("text") if x == "text" else F.col("_others")[x]
    return packed.select(*(changed[x].cast(docs.schema[x].dataType).alias(x) if x in changed else own(x).alias(x) for x in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without a language (null ones and those without a letter) and gives the others theirs.

    Each text is read by a model of the texts that have a lang.  What it finds fills a missing
    lang, and replaces one that the text clearly isn't written in.  If no text has one, there is
    no model, and lang stays null."""
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_languages(docs)
    if model is None:
        return written
    given, found = F.col("_others")["lang"], F.nullif("lang_pred", F.lit(UNKNOWN))
    lang = F.when(given.isNull() | (F.col("score") >= SURE), found).otherwise(given)
    return _restored(predict_languages(_with_others(written), model), docs, lang=lang)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a number that a row keeps however its files are split among tasks.
    Rows that don't come straight from files are saved first."""
    place = F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index")
    try:
        return docs.select("*", place.alias("_row"))
    except AnalysisException:
        folder = new_run_folder(spark, "numbered")
        write_parquet(docs, folder)
        return spark.read.schema(docs.schema).parquet(folder).select("*", place.alias("_row"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest doc_id.

    Rows count one by one, whatever their doc_id: of near copies that repeat a doc_id one
    stays, and different texts under one doc_id all stay.  A row without a doc_id stays
    unless it is a near copy of another row that is kept; one with a doc_id goes first."""
    numbered = _numbered(spark, docs)
    groups = similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_first")).select("_first._row")
    dropped = groups.select("_row").join(kept, "_row", "left_anti").checkpoint()
    return without_ids(numbered, dropped, "_row").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out what an earlier document has too; a text of which nothing is left goes."""
    cut = remove_repeated_strings(_with_others(docs), whole_characters=True)
    return _restored(cut, docs, text=F.col("kept_bytes").cast("string")).where(F.col("text").rlike(r"\S"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces passwords and keys in the texts."""
    folder = create_ledger(spark, new_run_folder(spark, "secrets"))
    history = _with_others(docs).withColumnRenamed("doc_id", "path")
    update_ledger(history, folder)
    return _restored(secrets_by_path(history, folder), docs, text=redacted("text", "secrets"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens, each in one language."""
    return pack_documents(docs, by="lang")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        write_parquet(stage(spark, docs, root), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
