"""Decoding usage-event JSON into typed columns.

One body or log value is parsed once; each member is checked for its JSON
type. The same checks serve the ingestion endpoint (requests) and the
aggregation job (event log records), which differ only in which members they
require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import json_fields as J
from meterline.session import materialize

_MEMBERS = ("event_id", "tenant_id", "type", "quantity", "resource_id", "timestamp", "metadata")


def _members(df: DataFrame, text: str) -> DataFrame:
    """Parse once; extract each member and its JSON type once, as columns."""
    df = spread(df).withColumn("_v", J.parse(F.col(text)))
    v = F.col("_v")
    df = df.select(
        "*",
        J.json_kind(v).alias("_kind"),
        *[J.field(v, name).alias(f"_m_{name}") for name in _MEMBERS],
    )
    return df.select("*", *[J.json_kind(_m(name)).alias(f"_k_{name}") for name in _MEMBERS])


def spread(df: DataFrame) -> DataFrame:
    """Spread a raw JSON scan over the cluster's cores before parsing it.

    Parsing is the costly step. Large inputs already scan as many splits as
    there are cores or more and are left alone; a small table stored as one
    file would otherwise be parsed by a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _m(name: str) -> Column:
    return F.col(f"_m_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _present(name: str) -> Column:
    """Member exists and is not JSON null (null means absent)."""
    return _k(name).isNotNull() & (_k(name) != "VOID")


def _typed_ok(name: str, check: Column) -> Column:
    """Absent (or JSON null), or present with the right type."""
    return ~_present(name) | F.coalesce(check, F.lit(False))


def _is_string(name: str) -> Column:
    return _k(name) == "STRING"


def _is_number(name: str) -> Column:
    """A number within the range of a double; 1e400 reads as infinite and is none."""
    return _k(name).rlike(J.NUMBER) & (F.abs(J.as_double(_m(name))) < float("inf"))


def _strings(name: str) -> Column:
    return F.when(_is_string(name), J.as_string(_m(name)))


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Type every request body as the ingestion endpoint decodes it.

    Adds ``malformed`` (not JSON null nor one object, or a member of the wrong
    type), ``missing_field`` (event_id, tenant_id or type absent or empty) and
    the typed event columns. Unknown members are ignored, JSON null counts as
    absent, and an absent quantity is 0. The event time is the body's timestamp
    in UTC, or ``received_at`` when it is absent or the zero time.
    """
    df = _members(requests, "body")
    ts = J.parse_rfc3339(J.as_string(_m("timestamp")))
    df = df.withColumn("_ts", F.when(_is_string("timestamp"), ts))
    well_typed = (
        _typed_ok("event_id", _is_string("event_id"))
        & _typed_ok("tenant_id", _is_string("tenant_id"))
        & _typed_ok("type", _is_string("type"))
        & _typed_ok("resource_id", _is_string("resource_id"))
        & _typed_ok("quantity", _is_number("quantity"))
        & _typed_ok("timestamp", F.col("_ts").isNotNull())
        & _typed_ok("metadata", J.is_object_of_strings(_m("metadata")))
    )
    is_null_body = F.col("_kind") == "VOID"
    is_obj = F.col("_kind").startswith("OBJECT<")
    df = df.withColumn("malformed", F.coalesce(~(is_null_body | (is_obj & well_typed)), F.lit(True)))
    ok = ~F.col("malformed")
    df = df.select(
        "*",
        F.when(ok, _strings("tenant_id")).alias("tenant_id"),
        F.when(ok, _strings("event_id")).alias("event_id"),
        F.when(ok, _strings("type")).alias("event_type"),
        F.when(ok, F.coalesce(J.as_double(_m("quantity")), F.lit(0.0))).alias("quantity"),
        F.when(ok, _strings("resource_id")).alias("_resource"),
        F.when(ok & _present("metadata"), J.string_map(_m("metadata"))).alias("_metadata"),
    )
    missing = ok & ~(J.nonempty(F.col("event_id")) & J.nonempty(F.col("tenant_id")) & J.nonempty(F.col("event_type")))
    event_time = F.when(
        F.col("_ts").isNull() | J.is_zero_time(F.col("_ts")), F.col("received_at")
    ).otherwise(F.col("_ts"))
    return df.select(
        *requests.columns,
        "malformed",
        F.coalesce(missing, F.lit(False)).alias("missing_field"),
        "tenant_id",
        "event_id",
        "event_type",
        "quantity",
        F.when(F.col("_resource") != "", F.col("_resource")).alias("resource_id"),
        F.when(ok, event_time).alias("occurred_at"),
        F.when(F.size("_metadata") > 0, F.col("_metadata")).alias("metadata"),
    )


def decode_log_values(log: DataFrame, check_resource: bool = True, tag: str | None = None) -> DataFrame:
    """Type every event log value as the aggregation job reads it.

    A value decodes when it is one JSON object with non-empty string event_id,
    tenant_id and type, a number or no quantity (then 0) and an RFC 3339
    timestamp with zone. With ``check_resource`` a present resource_id must be
    a string. Metadata and unknown members are ignored. Adds ``decoded`` and
    the typed event columns (null when not decoded). With ``tag``, adds
    ``tag_value``, the string that metadata has under this key, if any.
    """
    df = _members(log, "value")
    ts = J.parse_rfc3339(J.as_string(_m("timestamp")))
    df = df.select(
        "*",
        F.when(_is_string("timestamp"), ts).alias("_ts"),
        _strings("event_id").alias("_event_id"),
        _strings("tenant_id").alias("_tenant_id"),
        _strings("type").alias("_type"),
        _strings("resource_id").alias("_resource"),
    )
    decoded = (
        F.col("_kind").startswith("OBJECT<")
        & J.nonempty(F.col("_event_id"))
        & J.nonempty(F.col("_tenant_id"))
        & J.nonempty(F.col("_type"))
        & _typed_ok("quantity", _is_number("quantity"))
        & F.col("_ts").isNotNull()
    )
    if check_resource:
        decoded = decoded & _typed_ok("resource_id", _is_string("resource_id"))
    df = df.withColumn("decoded", F.coalesce(decoded, F.lit(False)))
    d = F.col("decoded")
    return df.select(
        *log.columns,
        "decoded",
        F.when(d, F.col("_tenant_id")).alias("tenant_id"),
        F.when(d, F.col("_event_id")).alias("event_id"),
        F.when(d, F.col("_type")).alias("event_type"),
        F.when(d, F.coalesce(J.as_double(_m("quantity")), F.lit(0.0))).alias("quantity"),
        F.when(d & (F.col("_resource") != ""), F.col("_resource")).alias("resource_id"),
        F.when(d, F.col("_ts")).alias("occurred_at"),
        *([] if tag is None else [F.when(d, J.string_under(_m("metadata"), tag)).alias("tag_value")]),
    )


def keep_raw_for_rejects(typed: DataFrame, raw: str, rejected) -> DataFrame:
    """Keep the raw JSON text only on rows that go to a quarantine."""
    return typed.withColumn(raw, F.when(rejected, F.col(raw)))


def typed_log(log: DataFrame, check_resource: bool = False) -> DataFrame:
    """The log decoded once into a staged Parquet table (see :func:`typed_requests`).

    The raw value is kept only for records that do not decode.
    """
    decoded = decode_log_values(log, check_resource=check_resource)
    return materialize(keep_raw_for_rejects(decoded, "value", ~F.col("decoded")), "typed_event_log")


def decoded_events(log: DataFrame, check_resource: bool = False) -> DataFrame:
    """Only the log records that decode, with their typed event columns."""
    return typed_log(log, check_resource).where("decoded").drop("decoded")


def typed_requests(requests: DataFrame) -> DataFrame:
    """Requests typed once into a staged Parquet table under the work folder.

    Every later step filters on the flags this produces. Filtering the parse
    output directly would let the optimizer push the filter below the
    projections and re-inline the JSON parse into each flag it tests; reading
    the staged table parses each body exactly once and cuts the lineage. The
    raw body is kept only for rejected requests, which the quarantine needs.
    """
    parsed = parse_request_bodies(requests)
    rejected = F.col("malformed") | F.col("missing_field")
    return materialize(keep_raw_for_rejects(parsed, "body", rejected), "typed_requests")
