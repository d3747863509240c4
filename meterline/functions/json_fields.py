"""Strict JSON field checks, as a statically typed decoder applies them.

``from_json`` is looser than the ingestion endpoint's decoder: it turns numbers
into string ids, accepts quoted quantities and reads date-only or epoch
timestamps. Each body is therefore parsed once into a VARIANT and every field's
JSON type is checked with ``schema_of_variant``. All of this stays in the JVM,
inside whole-stage code generation where the expressions allow it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number types as ``schema_of_variant`` names them.
NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

# RFC 3339 date-time with a zone: upper-case T and Z, optional fraction.
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# 0001-01-01T00:00:00Z, the zero time a client sends when it sets no time.
ZERO_TIME_MICROS = -62135596800000000


# Closes the array that a text is parsed in; no text can know it.
_LAST = uuid.uuid4().hex


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two array elements: only if it is a single
    value does the second one come right after it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _LAST, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """Type name of a VARIANT ('OBJECT<...>', 'STRING', 'VOID', ...)."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The named member as a VARIANT; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def present(member: Column) -> Column:
    """True when a member exists and is not JSON null (null means absent)."""
    return member.isNotNull() & ~F.is_variant_null(member)


def is_object(v: Column) -> Column:
    return json_kind(v).startswith("OBJECT<")


def is_string(member: Column) -> Column:
    return json_kind(member) == "STRING"


def is_number(member: Column) -> Column:
    return json_kind(member).rlike(NUMBER)


def is_integer(member: Column) -> Column:
    return json_kind(member).rlike(INTEGER)


def as_string(member: Column) -> Column:
    return F.try_variant_get(member, "$", "string")


def as_double(member: Column) -> Column:
    return F.try_variant_get(member, "$", "double")


def as_long(member: Column) -> Column:
    return F.try_variant_get(member, "$", "bigint")


def parse_rfc3339(text: Column) -> Column:
    """Instant of an RFC 3339 string, null unless well formed and valid.

    The pattern check enforces the RFC 3339 shape; the ISO-8601 cast then
    rejects impossible dates, hours, seconds and offsets. Digits past
    microseconds are cut, since timestamps hold microseconds.
    """
    return F.when(text.rlike(RFC3339), text.try_cast("timestamp"))


def string_map(member: Column) -> Column:
    """A JSON object of strings as a map; JSON null values become ''."""
    entries = F.try_variant_get(member, "$", "map<string,variant>")
    return F.transform_values(entries, lambda _k, x: F.coalesce(as_string(x), F.lit("")))


def string_under(member: Column, key: str) -> Column:
    """The string that a JSON object has under any key; null when it is absent or no string."""
    value = F.element_at(F.try_variant_get(member, "$", "map<string,variant>"), F.lit(key))
    return F.when(json_kind(value) == "STRING", as_string(value))


def is_object_of_strings(member: Column) -> Column:
    """True for an object whose values are all strings or JSON null, however many there are."""
    values = F.map_values(F.try_variant_get(member, "$", "map<string,variant>"))
    return F.coalesce(F.forall(values, lambda v: v.isNull() | json_kind(v).isin("STRING", "VOID")), F.lit(False))


def is_zero_time(ts: Column) -> Column:
    return F.unix_micros(ts) == F.lit(ZERO_TIME_MICROS)


def nonempty(text: Column) -> Column:
    return text.isNotNull() & (text != "")
