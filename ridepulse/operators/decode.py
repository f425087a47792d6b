"""Decoding raw JSON ride messages into typed rides.

Each message should be one JSON object whose keys are ride field names in any
letter case. A message that cannot be decoded keeps its raw text and gets the
first reason that applies:

``malformed_json``
    not exactly one JSON object (cut short, empty, single-quoted, an array,
    ``null``, trailing characters, ``NaN`` literals).
``unknown_field``
    a key that is not a ride field.
``bad_value``
    a value of the wrong kind: ints and doubles take JSON numbers or numeric
    strings (ints truncate toward zero; NaN and infinities are refused),
    strings take strings or the JSON text of a number or boolean, instants take
    ``yyyy-MM-dd HH:mm:ss`` (a real UTC instant) or integer epoch milliseconds.
``missing_event_time``
    the drop-off instant is null, absent or an object.

A missing or null number becomes 0, a missing string or pickup instant null.
When a field is given twice, in any case, the last value wins.

Everything runs as JVM expressions: the text is parsed once into a map of
variants (which keeps each value's JSON type), and two array-wrapping length
checks reject trailing characters the object parser would ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.schema import RIDE_FIELDS

# Why a message is rejected, in the order in which reasons apply.
REASONS = ("malformed_json", "unknown_field", "bad_value", "missing_event_time")

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Epoch milliseconds that a timestamp can hold, less a year for the windows around them.
_MAX_EPOCH_MS = 2**63 // 1000 - 366 * 86_400_000
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_FIELD_NAMES_LOWER = [name.lower() for name, _ in RIDE_FIELDS]


def single_json_object(value: Column) -> Column:
    """True when ``value`` holds exactly one JSON value and nothing after it.

    The object parser stops at the end of the first object and ignores what
    follows (``{...}}``). Wrapping the text as ``[v,0]`` and ``[0,v]`` and
    asking for two elements rejects any trailing characters.
    """
    first = F.concat(F.lit("["), value, F.lit(",0]"))
    last = F.concat(F.lit("[0,"), value, F.lit("]"))
    return F.coalesce(
        (F.json_array_length(first) == 2) & (F.json_array_length(last) == 2), F.lit(False)
    )


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def one_per_seq(messages: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies of a message are dropped.

    Copies share their ``seq`` and text, so any one of them stands for the
    message; the aggregate combines copies map-side before the shuffle.
    """
    return messages.groupBy("seq").agg(F.first("value").alias("value"))


_NUMERIC = "({t} IN ('BIGINT', 'DOUBLE', 'FLOAT', 'STRING') OR {t} LIKE 'DECIMAL%')"


def _q(name: str, prefix: str = "") -> str:
    return f"`{prefix}{name}`"


def _as_written(name: str, text: str) -> str:
    """SQL for the digits a number has in the message (``2.50``), which the parser rewrites.

    The last number under the field's name that equals the parsed one counts.
    """
    number = rf'(?i)(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    same = f"x -> try_cast(x AS double) = try_cast({text} AS double)"
    return f"coalesce(try_element_at(filter(regexp_extract_all(value, r'{number}', 1), {same}), -1), {text})"


def _value_sql(name: str, kind: str) -> tuple[str, str]:
    """SQL for (typed value, absent flag) of a field from ``_t_``, ``_s_`` and ``_d_`` columns."""
    t, text, d = _q(name, "_t_"), _q(name, "_s_"), _q(name, "_d_")
    absent = f"({t} IS NULL OR {t} = 'VOID')"
    finite = f"({d} IS NOT NULL AND NOT isnan({d}) AND abs({d}) != double('Infinity'))"
    if kind == "int":
        value = f"CAST(CASE WHEN {absent} THEN 0 WHEN {finite} THEN try_cast({d} AS int) END AS int)"
    elif kind == "double":
        value = f"CAST(CASE WHEN {absent} THEN 0.0D WHEN {finite} THEN {d} END AS double)"
    elif kind == "string":
        value = (
            f"CASE WHEN {t} IN ('STRING', 'BOOLEAN') THEN {text} "
            f"WHEN {_NUMERIC.format(t=t)} THEN {_as_written(name, text)} END"
        )
    else:
        from_text = (
            f"CASE WHEN {t} = 'STRING' AND {text} RLIKE '{_TIME_TEXT}' "
            f"THEN try_to_timestamp({text}, 'yyyy-MM-dd HH:mm:ss') END"
        )
        from_millis = (
            f"CASE WHEN {t} = 'BIGINT' AND try_cast({text} AS bigint) BETWEEN {-_MAX_EPOCH_MS} AND {_MAX_EPOCH_MS} "
            f"THEN timestamp_millis(try_cast({text} AS bigint)) END"
        )
        value = f"coalesce({from_text}, {from_millis})"
        if name == "tpep_dropoff_datetime":
            absent = f"({absent} OR {t} LIKE 'OBJECT%')"
    return value, absent


def decode_messages(messages: DataFrame, ignore_unknown: bool = False) -> DataFrame:
    """``seq``, ``value``, the 18 typed ride fields and ``error`` for each message row.

    Use :func:`decode_distinct` when the source may redeliver. With
    ``ignore_unknown``, keys that are no ride field are skipped. Each
    step below reads only the columns of the step before, so every value is
    parsed and converted once.
    """
    names = [n for n, _ in RIDE_FIELDS]
    parsed = messages.select(
        F.col("seq").cast("long").alias("seq"),
        F.col("value"),
        F.from_json("value", "map<string,variant>", _JSON_OPTIONS).alias("_m"),
        single_json_object(F.col("value")).alias("_single"),
    )
    known = ", ".join(f"'{n}'" for n in _FIELD_NAMES_LOWER)
    flagged = parsed.selectExpr(
        "seq",
        "value",
        "_m",
        "value IS NULL OR _m IS NULL OR NOT _single AS _malformed",
        "transform(map_keys(_m), k -> lower(k)) AS _lk",
    ).selectExpr(
        "seq",
        "value",
        "_m",
        "_malformed",
        "false AS _unknown" if ignore_unknown else f"size(array_except(_lk, array({known}))) > 0 AS _unknown",
        "size(array_distinct(_lk)) < size(_lk) AS _collide",
        "_lk",
    )
    # Keys matched in any case; when two keys differ only in case the last one wins.
    mapped = flagged.selectExpr(
        "*", "CASE WHEN NOT _collide THEN map_from_arrays(_lk, map_values(_m)) END AS _lm"
    )
    variants = mapped.selectExpr(
        "seq",
        "value",
        "_malformed",
        "_unknown",
        *[
            f"CASE WHEN _collide THEN element_at(filter(map_entries(_m), e -> lower(e.key) = "
            f"{_sql_str(n.lower())}), -1).value ELSE _lm[{_sql_str(n.lower())}] END AS {_q(n, '_v_')}"
            for n in names
        ],
    )
    typed = variants.selectExpr(
        "seq",
        "value",
        "_malformed",
        "_unknown",
        *[f"schema_of_variant({_q(n, '_v_')}) AS {_q(n, '_t_')}" for n in names],
        *[f"CAST({_q(n, '_v_')} AS string) AS {_q(n, '_s_')}" for n in names],
    )
    numbers = typed.selectExpr(
        "*",
        *[
            f"CASE WHEN {_q(n, '_t_')} = 'STRING' AND NOT {_q(n, '_s_')} RLIKE r'{_NUMBER_TEXT}' THEN NULL "
            f"WHEN {_NUMERIC.format(t=_q(n, '_t_'))} THEN try_cast({_q(n, '_s_')} AS double) END AS {_q(n, '_d_')}"
            for n, k in RIDE_FIELDS
            if k in ("int", "double")
        ],
    )
    values = [(n, *_value_sql(n, k)) for n, k in RIDE_FIELDS]
    converted = numbers.selectExpr(
        "seq",
        "value",
        "_malformed",
        "_unknown",
        *[f"{v} AS {_q(n)}" for n, v, _ in values],
        *[f"{a} AS {_q(n, '_a_')}" for n, _, a in values],
    )
    # A value is bad when it was given but did not convert.
    bad = " OR ".join(f"({_q(n)} IS NULL AND NOT {_q(n, '_a_')})" for n in names)
    with_error = converted.selectExpr(
        "seq",
        "value",
        *names,
        "CASE WHEN _malformed THEN 'malformed_json' WHEN _unknown THEN 'unknown_field' "
        f"WHEN {bad} THEN 'bad_value' WHEN `_a_tpep_dropoff_datetime` THEN 'missing_event_time' END AS error",
    )
    ok = F.col("error").isNull()
    result = F.struct(
        F.col("seq").alias("seq"),
        F.col("value").alias("value"),
        *[F.when(ok, F.col(n)).alias(n) for n in names],
        F.col("error").alias("error"),
    )
    # A filter on the outcome would otherwise be pushed below these
    # projections, with every use of a parsed value inlined into the
    # predicate (the text would be parsed hundreds of times per message).
    # Rows leave the decoder through a one-element generator, which filters
    # on its output cannot pass, so each message is parsed once.
    return with_error.select(F.inline(F.array(result)))


def decode_distinct(messages: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Decode every message row, then keep one row per ``seq``.

    Decoding runs map-side before the shuffle that drops redelivered copies,
    so the shuffle carries typed fields rather than JSON text; the raw text
    travels only with rejected messages, which the quarantine keeps. Copies
    share their text, so whichever copy survives decodes the same.

    Decoding is CPU-bound, so an input read in fewer splits than
    ``min_partitions`` (default: the cluster's parallelism) is spread out
    first; large inputs already arrive in many splits and are not moved.
    """
    wanted = min_partitions or messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < wanted:
        messages = messages.repartition(wanted)
    decoded = decode_messages(messages).withColumn(
        "value", F.when(F.col("error").isNotNull(), F.col("value"))
    )
    return decoded.dropDuplicates(["seq"])


def ride_decode(messages: DataFrame) -> DataFrame:
    """``seq``, the 18 ride fields and ``error``, one row per distinct ``seq``."""
    return decode_distinct(messages).drop("value")


def valid_rides(decoded: DataFrame) -> DataFrame:
    """Accepted messages as typed rides: ``seq`` and the 18 fields."""
    return decoded.where(F.col("error").isNull()).select("seq", *[n for n, _ in RIDE_FIELDS])


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and reason: ``seq, value, error``."""
    return decoded.where(F.col("error").isNotNull()).select("seq", "value", "error")


def decode_again(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages decoded once more, with unknown keys skipped.

    :func:`valid_rides` of the result are the recovered rides, and
    :func:`quarantine` the rest with the reason that now applies.
    """
    return decode_messages(quarantined.select("seq", "value"), ignore_unknown=True)


def outcome_metrics() -> list[Column]:
    """Aggregates that count the messages of each outcome, to take along in any pass over them."""
    accepted = F.count(F.when(F.col("error").isNull(), 1)).alias("accepted")
    return [accepted, *[F.count(F.when(F.col("error") == reason, 1)).alias(reason) for reason in REASONS]]


def counted_outcomes(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    """The values of :func:`outcome_metrics` as :func:`outcome_counts` gives them."""
    rows = [(None if name == "accepted" else name, metrics[name]) for name in ("accepted", *REASONS) if metrics[name]]
    return spark.createDataFrame(rows, "error string, messages long").coalesce(1)


def outcome_counts(decoded: DataFrame) -> DataFrame:
    """``error, messages``: how many messages had each outcome (null = accepted)."""
    return decoded.groupBy("error").agg(F.count(F.lit(1)).alias("messages"))
