"""Column expressions over shopper event messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text: yyyy-MM-ddTHH:mm:ss, optional fraction and trailing Z; no zone means UTC.
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"


def value_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_event_time(text: Column) -> Column:
    """Event time text -> UTC wall-clock timestamp (no zone); other text -> NULL."""
    return F.when(text.rlike(_EVENT_TIME), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    Set into an array before a further element, the text must leave exactly two elements;
    ``from_json`` alone would not notice text behind the object.
    """
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.coalesce(elements == 2, F.lit(False))


def json_text(value: Column) -> Column:
    """The text of a JSON string held as a variant; any other JSON type -> NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_other_type(value: Column) -> Column:
    """True when a variant holds something else than a string or a JSON null."""
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))
