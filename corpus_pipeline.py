"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import line_dedup, minhash_dedup, mixing, packing, toxicity
from ridepulse.session import new_run_dir
from ridepulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents made only of them."""
    cut = line_dedup.remove_repeated_lines(docs.withColumn("_had_text", F.length("text") > 0))
    return cut.where("text is null or text != '' or not _had_text").drop("_had_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = minhash_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their weights; a document taken several times gives as many rows."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents with their places."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
