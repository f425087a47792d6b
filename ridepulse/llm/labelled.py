"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a document belongs to the fold held out from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def sample_by_label(docs: DataFrame, ids: DataFrame, label: str, rows: int) -> pa.Table:
    """About ``rows`` documents of each label, as ``doc_id, text, <label>``.

    ``ids`` holds the candidates as ``doc_id, <label>``. They are counted, and a
    share of each label is taken by a hash of the id, so the sample is the same
    in every run. The sampled ids, bounded by ``rows``, are sent to all tasks.
    """
    counts = ids.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == value, min(1.0, rows / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    chosen = ids.where(draw < share).select("doc_id", label).dropDuplicates(["doc_id"]).toArrow()
    spark = docs.sparkSession
    chosen = F.broadcast(spark.createDataFrame(chosen))
    found = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    return found.toArrow().sort_by("doc_id")
