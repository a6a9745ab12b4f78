"""Shopper event decoding and archive preparation.

The stages compose as ``decode -> flatten -> time columns -> defaults -> float``
and accept batch and streaming DataFrames alike (they are stateless
projections).  Every stage keeps ``partition`` and ``offset`` when present so
records stay traceable to the broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.events import is_json_object, is_other_type, json_text, parse_event_time, value_text
from storeline.schemas import ARCHIVE_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA, EVENT_TYPES

_CORRUPT = "_corrupt_record"


def _texts_as_variants(schema: T.StructType) -> T.StructType:
    """The schema with variants for strings: read as strings, numbers and objects would pass for text."""
    def kind(t: T.DataType) -> T.DataType:
        return _texts_as_variants(t) if isinstance(t, T.StructType) else T.VariantType() if t == T.StringType() else t
    return T.StructType([T.StructField(f.name, kind(f.dataType)) for f in schema])


_DECODE_SCHEMA = _texts_as_variants(EVENT_SCHEMA).add(_CORRUPT, T.StringType())
_DECODE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false"}
_TEXT_FIELDS = [f.name for f in EVENT_SCHEMA if f.dataType == T.StringType()]

# Defaults for fields that only some event types carry.
EVENT_DEFAULTS = {"quantity": 0, "totalAmount": 0.0, "paymentMethod": "", "recommendedProductId": "", "algorithm": ""}

FLAT_FIELDS = ["eventType", "customerId", "productId", "timestamp", "category", "source",
               "quantity", "totalAmount", "paymentMethod", "recommendedProductId", "algorithm"]


def _ids(df: DataFrame) -> list[str]:
    return [c for c in ("partition", "offset") if c in df.columns]


def event_decode(messages: DataFrame, keep: list[str] | None = None, problem_column: bool = False) -> DataFrame:
    """Decode each message's JSON bytes into the ten typed event fields.

    Missing fields are NULL and unknown ones ignored; a field of the wrong JSON
    type is NULL while the others are kept.  A NULL, empty or unparseable value
    (anything but one JSON object) gives all ten NULL.  ``problem_column=True``
    adds ``problem``: malformed_json, bad_field or NULL.
    """
    keep = _ids(messages) if keep is None else keep
    text = value_text("value")
    parsed = F.when(is_json_object(text), F.from_json(text, _DECODE_SCHEMA, _DECODE_OPTIONS))
    # A one-element explode is a barrier the optimizer does not push filters or
    # projections through, so each value is parsed once however many fields
    # and filters later stages use.
    out = messages.select(*keep, F.explode_outer(F.array(parsed)).alias("_e"))
    members = [F.col(f"_e.metadata.{m}") for m in EVENT_SCHEMA["metadata"].dataType.names]
    metadata = F.when(F.col("_e.metadata").isNotNull(),
                      F.struct(*[json_text(m).alias(n) for m, n in zip(members, EVENT_SCHEMA["metadata"].dataType.names)]))
    cols = [(metadata if f == "metadata" else json_text(F.col(f"_e.{f}")) if f in _TEXT_FIELDS else F.col(f"_e.{f}"))
            .alias(f) for f in EVENT_FIELDS]
    if problem_column:
        bad = F.col(f"_e.{_CORRUPT}").isNotNull()
        for value in [F.col(f"_e.{f}") for f in _TEXT_FIELDS] + members:
            bad = bad | is_other_type(value)
        cols.append(F.when(F.col("_e").isNull(), "malformed_json").when(bad, "bad_field").alias("problem"))
    # A second barrier: later stages use a field several times, but its type is checked once.
    names = EVENT_FIELDS + ["problem"] * problem_column
    return (out.select(*keep, F.explode(F.array(F.struct(*cols))).alias("_f"))
            .select(*keep, *[F.col(f"_f.{n}").alias(n) for n in names]))


def event_flatten(decoded: DataFrame) -> DataFrame:
    """Replace ``metadata`` by its two members ``category`` and ``source``."""
    keep = [c for c in decoded.columns if c not in EVENT_FIELDS]
    return decoded.select(*keep, *[
        (F.col(f"metadata.{f}").alias(f) if f in ("category", "source") else F.col(f))
        for f in FLAT_FIELDS])


def event_time_columns(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_time") -> DataFrame:
    """Parse the event time text once and derive the UTC ``event_date`` and ``event_hour``."""
    parsed = df.withColumn(out_col, parse_event_time(F.col(text_col)))
    return parsed.withColumns({
        "event_date": F.to_date(out_col),
        "event_hour": F.hour(out_col),
    })


def event_defaults(df: DataFrame) -> DataFrame:
    """Fill absent purchase, cart and recommendation fields; the rest stay NULL."""
    return df.fillna(EVENT_DEFAULTS)


def event_amount_float(df: DataFrame) -> DataFrame:
    """Narrow ``totalAmount`` to single precision for the archive."""
    return df.withColumn("totalAmount", F.col("totalAmount").cast("float"))


def decoded_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded, flattened, time-parsed and defaulted events (double amounts).

    Columns: the kept message columns, the flat fields (``timestamp`` still
    text), ``event_time``, ``event_date`` and ``event_hour``.
    """
    return event_defaults(event_time_columns(event_flatten(event_decode(messages, keep))))


def archive_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Archive rows: decoded events with the parsed time as ``timestamp`` and float amounts."""
    keep = [] if keep is None else keep
    ev = event_amount_float(decoded_events(messages, keep))
    return ev.drop("timestamp").withColumnRenamed("event_time", "timestamp").select(*keep, *ARCHIVE_COLUMNS)


def _with_reason(messages: DataFrame) -> DataFrame:
    """Each record as ``record``, with the first ``reason`` against it or NULL."""
    text = value_text("value")
    decoded = event_decode(messages.select("value", F.struct("*").alias("record")), ["value", "record"],
                           problem_column=True)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.trim(text) == "", "empty_value")
              .when(F.col("problem").isNotNull(), F.col("problem"))
              .when(parse_event_time(F.col("timestamp")).isNull(), "bad_timestamp")
              .when(~F.coalesce(F.col("eventType").isin(EVENT_TYPES), F.lit(False)), "unknown_event_type"))
    return decoded.select("record", reason.alias("reason"))


def event_quarantine(messages: DataFrame) -> DataFrame:
    """Records with a problem, with the first reason that applies.

    Reasons in order: null_value, empty_value, malformed_json, bad_field,
    bad_timestamp, unknown_event_type.  The other records are those of
    :func:`clean_messages`.
    """
    return (_with_reason(messages).filter(F.col("reason").isNotNull())
            .select("record.partition", "record.offset", value_text(F.col("record.value")).alias("raw_value"), "reason"))


def clean_messages(messages: DataFrame) -> DataFrame:
    """Records without any quarantine reason (they continue to the archive)."""
    return _with_reason(messages).filter(F.col("reason").isNull()).select("record.*")


def event_dedupe(messages: DataFrame) -> DataFrame:
    """Keep the first copy of each set of byte-identical messages.

    The kept copy is the earliest by broker timestamp, then partition, then
    offset; ``copies`` is the size of the set.  NULL and empty values are never
    merged.  ``min_by`` and ``count`` are combinable, so a message re-sent many
    times is reduced map-side before the shuffle on its bytes.
    """
    mergeable = F.col("value").isNotNull() & (F.length("value") > 0)
    keyed = messages.select("partition", "offset", "timestamp", "value")
    merged = (keyed.filter(mergeable)
              .groupBy("value")
              .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
                   F.count(F.lit(1)).alias("copies"))
              .select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                      "value", "copies"))
    single = keyed.filter(~mergeable).select("partition", "offset", "value", F.lit(1).cast("bigint").alias("copies"))
    return merged.unionByName(single).select("partition", "offset", value_text("value").alias("value"), "copies")


def event_publish(decoded: DataFrame) -> DataFrame:
    """Serialise decoded events as sparse JSON: absent fields omitted, metadata always present.

    Input: ``event_decode`` rows; rows without an event type are skipped.  The
    result has ``value`` text ready for a Kafka or text sink (no message key).
    """
    keep = _ids(decoded)
    no_meta = F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("source"))
    body = F.struct("eventType", "customerId", "productId", "timestamp",
                    F.coalesce(F.col("metadata"), no_meta).alias("metadata"),
                    "quantity", "totalAmount", "paymentMethod", "recommendedProductId", "algorithm")
    # to_json leaves out NULL fields at every level, so an empty metadata prints as {}.
    return decoded.filter(F.col("eventType").isNotNull()).select(*keep, F.to_json(body).alias("value"))


def _json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null, for a value held as a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _declared_types(schema: T.StructType, prefix: str = "") -> dict[str, str]:
    """JSON type of every declared field; members of an object are named ``object.member``."""
    out = {}
    for f in schema:
        is_object = isinstance(f.dataType, T.StructType)
        out[prefix + f.name] = "object" if is_object else "string" if f.dataType == T.StringType() else "number"
        out |= _declared_types(f.dataType, f"{prefix}{f.name}.") if is_object else {}
    return out


def event_schema_drift(messages: DataFrame) -> DataFrame:
    """Which fields and JSON types the messages carry, beside those that decoding declares.

    One row per field and type: ``messages`` with it, the earliest and latest broker time
    and a ``status``: unknown (no such field is declared, so decoding drops it), wrong_type
    or declared.  The members of ``metadata`` are fields too.  New fields show up by
    themselves, as names are read from the messages.  Only values that are one JSON object
    count; an object that repeats a name is left out.
    """
    text = value_text("value")
    spark, value = messages.sparkSession, F.when(is_json_object(text), F.try_parse_json(text))
    objects = messages.select("timestamp", F.explode(F.array(value)).alias("object")).filter(F.col("object").isNotNull())
    members = lambda column: spark.tvf.variant_explode(F.col(column).outer())
    top = objects.lateralJoin(members("object")).select("timestamp", F.col("key").alias("field"), "value")
    inner = top.filter((F.col("field") == "metadata") & (_json_type(F.col("value")) == "object")).select("timestamp", F.col("value").alias("inner"))
    inner = inner.lateralJoin(members("inner")).select("timestamp", F.concat(F.lit("metadata."), "key").alias("field"), "value")
    count = lambda rows: rows.groupBy("field", _json_type(F.col("value")).alias("json_type")).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    declared = F.create_map(*[F.lit(x) for pair in _declared_types(EVENT_SCHEMA).items() for x in pair])[F.col("field")]
    status = (F.when(declared.isNull(), "unknown").when((F.col("json_type") != declared) & (F.col("json_type") != "null"), "wrong_type")
              .otherwise("declared"))
    return count(top).unionByName(count(inner)).select("field", "json_type", status.alias("status"), "messages", "first_seen", "last_seen")
