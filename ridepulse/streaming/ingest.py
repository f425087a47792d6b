"""Ingesting ride messages: decode, keep valid rides, set bad messages aside.

Each micro-batch (``foreachBatch``) decodes its messages once and writes the
accepted rides, the quarantined messages (with raw text and reason) and the
count of messages per outcome, each under ``batch=<id>`` so a replayed batch
changes nothing. A message that an earlier batch stored is a redelivery and is
skipped. The highest ``seq`` so far, the only state the job keeps, tells which
messages need that comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import decode
from ridepulse.schema import KEPT_VERSIONS
from ridepulse.streaming import store


class IngestJob:
    """Per-batch logic of message ingestion; pass :meth:`process` to ``foreachBatch``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self._marks = store.Snapshots(spark, KEPT_VERSIONS)

    @property
    def rides(self) -> str:
        return f"{self.output}/rides"

    @property
    def quarantine(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.output}/counts"

    @property
    def _mark(self) -> str:
        return f"{self.output}/_state/max_seq"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        mark = store.read_snapshot(self.spark, self._mark, before=batch_id)
        max_seq = mark.first()["max_seq"] if mark is not None else None
        fresh = store.without_stored(batch.select("seq", "value"), [self.rides, self.quarantine], max_seq, batch_id)
        decoded = decode.decode_distinct(fresh).persist()
        # Counted in the pass that writes the rides.
        seen = Observation()
        observed = decoded.observe(seen, *decode.outcome_metrics(), F.max("seq").alias("max_seq"))
        store.write_batch(decode.valid_rides(observed), self.rides, batch_id)
        store.write_batch(decode.quarantine(decoded), self.quarantine, batch_id)
        store.write_batch(decode.counted_outcomes(self.spark, seen.get), self.counts, batch_id)
        top = seen.get["max_seq"]
        new_mark = max((v for v in (max_seq, top) if v is not None), default=None)
        store.write_batch(
            self.spark.createDataFrame([(new_mark,)], "max_seq long"), self._mark, batch_id
        )
        self._marks.wrote(self._mark, batch_id)
        decoded.unpersist()

    # --- readers -------------------------------------------------------------

    def read_rides(self) -> DataFrame:
        return store.read_all(self.spark, self.rides).drop("batch")

    def read_quarantine(self) -> DataFrame:
        return store.read_all(self.spark, self.quarantine).drop("batch")

    def read_counts(self) -> DataFrame:
        """Messages per outcome over every batch so far."""
        rows = store.read_all(self.spark, self.counts)
        return rows.groupBy("error").agg(F.sum("messages").cast("long").alias("messages"))
