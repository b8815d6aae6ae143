"""The operators over the tables of a folder, as functions of (spark, folder).

Long results (texts, spans, token ids) are given as SHA-256 digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.bpe import encode_and_decode
from registro.llm.divergence import source_divergence
from registro.llm.embedding_groups import similar_vectors
from registro.llm.language import fit_languages, predict_languages
from registro.llm.nearest import nearest_neighbours
from registro.llm.packing import pack_documents
from registro.llm.quality import judge_quality
from registro.llm.secret_scan import RULES, create_ledger, secrets_by_path, update_ledger
from registro.llm.similarity_join import similar_documents
from registro.llm.suffix_dedup import remove_repeated_strings
from registro.llm.window_dedup import remove_repeated_windows
from registro.sources.register import read_table
from registro.sources.storage import new_run_folder


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 80 percent or more."""
    return similar_documents(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal keys in each document."""
    history = read_table(spark, root, "documents").select(F.col("doc_id").alias("path"), "text")
    folder = create_ledger(spark, new_run_folder(spark, "secrets"))
    update_ledger(history, folder)
    found = secrets_by_path(history, folder)
    spans = F.array_join(F.transform("secrets", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether it is worth keeping."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    coded = encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """A fifth of the documents, by id, from which no language is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors(read_table(spark, root, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier one has."""
    found = remove_repeated_strings(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier one has."""
    found = remove_repeated_windows(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return source_divergence(read_table(spark, root, "documents"))
