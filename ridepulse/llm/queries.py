"""The corpus operators applied to whole tables, as ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import (
    collocations,
    embedding_dedup,
    fingerprint,
    html_text,
    language,
    line_dedup,
    minhash_dedup,
    mixing,
    packing,
    secret_scan,
    toxicity,
    vector_codes,
    warc,
)
from ridepulse.llm.labelled import in_fold
from ridepulse.session import new_run_dir
from ridepulse.sources.tables import read_table


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing.tokenizer_path(), with_ids=False)


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def line_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that an earlier document has."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted 5 : 2 : 1 takes from each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives and list the records read back."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).drop("payload", "url")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the folds that aren't held out."""
    docs = read_table(spark, folder, "documents")
    dictionaries = language.language_dictionaries(docs.where(~in_fold(F.col("doc_id"))))
    return language.identify(docs, dictionaries).withColumn("held_out", in_fold(F.col("doc_id")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited text and its neighbour, compared."""
    return fingerprint.compare_with_edited(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the folds that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~in_fold(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).withColumn("held_out", in_fold(F.col("doc_id")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of eight codebook entries, with its error."""
    return vector_codes.coded_vectors(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))
