"""Arrival rates over spans that may start at any instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import prefix


def busiest_span(records: DataFrame, key: str, at: str, span: Column) -> DataFrame:
    """Each key's number of records, the most within one ``span``, and the earliest start that reaches it.

    A span runs from a record's time up to, but not including, that time plus
    ``span``. It holds the records before its end less those before its start,
    so both instants are placed among the records and read running totals there.
    No window or list gathers a busy key's records, however long the span.
    """
    counted = records.groupBy(key, F.col(at).alias("start")).agg(F.count(F.lit(1)).alias("records"))
    # An end that falls on a record's time comes before it, as that record is not in the span.
    opens = F.struct(F.col("start").alias("instant"), F.lit(1).alias("opens"), F.col("records"))
    closes = F.struct((F.col("start") + span).alias("instant"), F.lit(0).alias("opens"), F.lit(0).cast("long").alias("records"))
    marks = counted.select(key, "start", F.inline(F.array(opens, closes)))
    placed = prefix.before(marks, ["instant", "opens"], {"earlier": (F.sum, "records")}, keys=[key], name="arrival_marks")
    held = F.sum(F.when(F.col("opens") == 1, -F.col("earlier")).otherwise(F.col("earlier")))
    spans = placed.groupBy(key, "start").agg(held.alias("held"), F.sum("records").alias("records"))
    best = F.max(F.struct("held", (-F.unix_micros("start")).alias("sooner")))
    return spans.groupBy(key).agg(F.sum("records").alias("records"), best.alias("best")).select(
        key, "records", F.col("best.held").alias("peak_records"), F.timestamp_micros(-F.col("best.sooner")).alias("peak_from")
    )
