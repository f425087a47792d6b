"""Reading rides from CSV files and ride messages from files or a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.schema import MESSAGE_SCHEMA, RIDE_FIELDS
from ridepulse.session import ensure_utc

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_RAW_COLUMNS = [f"_c{i}" for i in range(len(RIDE_FIELDS))]
_RAW_SCHEMA = ", ".join(f"{c} string" for c in _RAW_COLUMNS)


def _typed(text, kind: str):
    if kind == "int":
        return text.try_cast("int")
    if kind == "double":
        return text.try_cast("double")
    if kind == "timestamp":
        return F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    return text


def read_ride_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rides from CSV files with a header: ``line`` plus the 18 ride fields.

    Columns are bound by header name, in any order, per file; nothing is
    inferred: every field is read as text and converted to its type (a value
    that does not convert is null, strings keep their exact text). ``line``
    is the 1-based position among all data lines in file-name, then file,
    order.

    Files are read in parallel splits. Each split's rows stay together in one
    task in file order, so a line's place is its split's offset plus its
    position in the split. A first pass over the plain text counts each split's
    lines and finds the headers. Its result has a row per split and is sent to
    all tasks, so the rows of a file never have to meet in one task.
    """
    ensure_utc(spark)
    raw = (
        spark.read.schema(_RAW_SCHEMA)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", *_place())
    )
    positioned = raw.join(F.broadcast(_splits(spark, path)), ["_file", "_block"])
    is_header = (F.col("_block") == 0) & (F.col("_row") == F.col("_first"))
    rows = positioned.where(~is_header).withColumn("_values", F.array(*_RAW_COLUMNS))
    line = F.col("_offset") + F.col("_row") - F.col("_first") + F.when(F.col("_block") == 0, 0).otherwise(1)
    fields = []
    for name, kind in RIDE_FIELDS:
        text = F.get("_values", F.col(f"_at_{name}") - 1)
        fields.append(_typed(text, kind).alias(name))
    return rows.select(line.cast("long").alias("line"), *fields)


def _place() -> list[Column]:
    """The file and split of a line, and a number that grows by one from line to line of a split."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ]


def _splits(spark: SparkSession, path: str) -> DataFrame:
    """One row per split of the CSV files: its first ``_row``, the data lines before it and where its file has each field.

    Text files are split like CSV files, whose reader skips blank lines. Every
    ride field has a small letter in its name, so lines without one, such as
    most rides, name no field and are not parsed.
    """
    lines = spark.read.text(path).where(F.col("value").rlike(r"[^\x00-\x20]")).select("value", *_place())
    may_be_header = (F.col("_block") == 0) & F.col("value").rlike("[a-z]")
    parsed = F.from_csv("value", _RAW_SCHEMA)
    names = F.array(*[F.trim(parsed[c]) for c in _RAW_COLUMNS])
    splits = (
        lines.withColumn("_names", F.when(may_be_header, names))
        .groupBy("_file", "_block")
        .agg(
            F.min("_row").alias("_first"),
            F.count(F.lit(1)).alias("_rows"),
            *[F.min_by(F.array_position("_names", name).cast("int"), "_row").alias(f"_at_{name}") for name, _ in RIDE_FIELDS],
        )
    )
    # A file's header is the first line of its first split.
    data_rows = F.col("_rows") - F.when(F.col("_block") == 0, 1).otherwise(0)
    # One row per split: ordering it in a single task is cheap.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum(data_rows).over(before), F.lit(0)).alias("_offset"),
        *[F.max(f"_at_{name}").over(Window.partitionBy("_file")).alias(f"_at_{name}") for name, _ in RIDE_FIELDS],
    )


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ride messages ``seq, value`` from a folder, with a fixed schema."""
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(path).select("seq", "value")


def stream_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Ride messages ``seq, value`` as a stream.

    ``max_per_trigger`` bounds a micro-batch: files per batch for a folder,
    offsets per batch for a topic. ``fmt="kafka"`` reads a topic (options
    ``kafka.bootstrap.servers`` and ``subscribe``); the offset and the
    partition make up ``seq``, since offsets repeat across partitions, and the
    bytes are decoded as UTF-8. That path needs the Kafka connector
    on the classpath.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        # Room for 16,384 partitions; within one, the order of offsets stays.
        seq = F.shiftleft(F.col("offset").cast("long"), 14) + F.col("partition")
        return reader.format("kafka").load().select(
            seq.alias("seq"), F.col("value").cast("string").alias("value")
        )
    reader = reader.schema(MESSAGE_SCHEMA).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(path).select("seq", "value")
