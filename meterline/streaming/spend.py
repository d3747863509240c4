"""Spend alerts from the event log as a stream, before any invoice exists.

A tenant's charges for a month are the prices of its daily totals so far. A
record changes one daily total, so it adds the difference of two prices, and
the running sum of these differences in log order tells the first record that
takes the tenant over its limit. Both running sums go over ranges of the log
(:mod:`meterline.operators.prefix`), so a busy tenant is split over tasks.

Between micro-batches only the daily totals are kept. A batch writes its alerts
under its own id before it changes the totals, and both are written once, so a
batch that is retried neither repeats nor loses an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import session
from meterline.functions import pricing as P
from meterline.functions import windows as W
from meterline.operators import billing as B
from meterline.operators import events as E
from meterline.operators.prefix import before
from meterline.sources import sinks

TOTAL_KEY = ["tenant_id", "event_type", "day"]
ALERT_COLUMNS = ["tenant_id", "month", "seq", "received_at", "spend_cents", "limit_cents"]
ALERT_SCHEMA = "tenant_id string, month date, seq long, received_at timestamp, spend_cents long, limit_cents long"
_CENTS = "decimal(20,0)"


def rates(tenants: DataFrame, plans: DataFrame, limits: DataFrame) -> DataFrame:
    """What prices a tenant's usage of a type: ``seats``, all its valid plan versions, and the tenant's limit.

    Tenants without a limit are left out, as are types without a valid plan:
    neither can cause an alert.
    """
    versions = B.parsed_plans(plans).where("plan.valid").groupBy("tenant_id", "event_type").agg(F.collect_list("plan").alias("plans"))
    watched = limits.where(F.col("limit_cents").isNotNull()).select("tenant_id", "limit_cents")
    return watched.join(B.conform_seats(tenants), "tenant_id").join(versions, "tenant_id")


def charge(quantity: Column) -> Column:
    """Cents for a daily total under all plan versions; those that can't price it add nothing."""
    def add(total: Column, plan: Column) -> Column:
        return total + F.coalesce(P.price(plan, quantity, F.col("seats")), F.lit(0)).cast(_CENTS)

    return F.aggregate("plans", F.lit(0).cast("decimal(38,0)"), lambda total, plan: add(total, plan).cast("decimal(38,0)"))


def _month(day: str) -> Column:
    return F.to_date(F.date_trunc("month", day))


def crossings(records: DataFrame, totals: DataFrame, rated: DataFrame) -> DataFrame:
    """The first record of each tenant and month after which its charges exceed the limit.

    ``records`` (seq, received_at, tenant_id, event_type, day, quantity) follow
    ``totals``, the daily totals before them. Charges that already exceeded the
    limit before the first record count as crossed at that record; callers
    leave out months that had their alert.
    """
    parts = records.join(rated.select("tenant_id", "event_type"), ["tenant_id", "event_type"], "left_semi").select(
        "seq", "received_at", *TOTAL_KEY, *W.exact_parts(F.col("quantity"), "own"), F.lit(1).alias("one")
    )
    sums = {"run_small": (F.sum, "own_small"), "run_large": (F.sum, "own_large"), "run_count": (F.sum, "one")}
    placed = before(parts, ["received_at", "seq"], sums, keys=TOTAL_KEY, name="spend_totals")
    stored = totals.select(*TOTAL_KEY, "base_small", "base_large", F.lit(True).alias("had"))
    priced = placed.join(stored, TOTAL_KEY, "left").join(rated, ["tenant_id", "event_type"])
    had = F.coalesce("had", F.lit(False)) | (F.col("run_count") > 0)
    spent = charge(W.joined_parts("base", "run", "own")) - F.when(had, charge(W.joined_parts("base", "run"))).otherwise(F.lit(0))
    steps = priced.select("seq", "received_at", "tenant_id", "limit_cents", _month("day").alias("month"), spent.cast(_CENTS).alias("spent"))
    running = before(steps, ["received_at", "seq"], {"earlier": (F.sum, "spent")}, keys=["tenant_id", "month"], name="spend_order")
    opening = (
        totals.join(rated, ["tenant_id", "event_type"])
        .groupBy("tenant_id", _month("day").alias("month")).agg(F.sum(charge(W.joined_parts("base")).cast(_CENTS)).alias("opening"))
    )
    spend = F.coalesce("opening", F.lit(0)) + F.col("earlier") + F.col("spent")
    over = running.join(opening, ["tenant_id", "month"], "left").withColumn("spend_cents", spend).where("spend_cents > limit_cents")
    first = F.min(F.struct("received_at", "seq", F.col("spend_cents").try_cast("long").alias("spend_cents"), "limit_cents"))
    return over.groupBy("tenant_id", "month").agg(first.alias("first")).select("tenant_id", "month", "first.*").select(*ALERT_COLUMNS)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, rated: DataFrame) -> None:
    """Find the alerts of one micro-batch, then add it to the daily totals."""
    session.prepare(spark)
    alerts, table = f"{root}/alerts", f"{root}/daily_totals"
    columns = ["seq", "received_at", "tenant_id", "event_type", "quantity", W.utc_date(F.col("occurred_at")).alias("day")]
    # Staged, since the flags would otherwise be parsed again for every use.
    records = session.materialize(E.decode_log_values(batch, check_resource=False).select("decoded", *columns), "spend_batch")
    records = records.where("decoded").join(rated.select("tenant_id").distinct(), "tenant_id", "left_semi")
    added = session.materialize(
        records.groupBy(*TOTAL_KEY).agg(*[F.sum(part).alias(name) for part, name in zip(W.exact_parts(F.col("quantity"), ""), ("small", "large"))]),
        "spend_added",
    )
    if added.isEmpty():
        return
    stored = None
    if sinks.path_exists(spark, table):
        # All days of the months that the batch touches.
        months = added.select(F.trunc("day", "month").alias("day")).union(added.select(F.last_day("day")))
        stored = sinks.near_partitions(spark.read.parquet(table), months, ["day"])
    if not sinks.path_exists(spark, f"{alerts}/batch_id={batch_id}/_SUCCESS"):
        totals = stored if stored is not None else added.limit(0).select(*TOTAL_KEY, F.col("small").alias("base_small"), F.col("large").alias("base_large"))
        found = crossings(records, totals, rated)
        if sinks.path_exists(spark, alerts):
            told = spark.read.schema(ALERT_SCHEMA + ", batch_id long").parquet(alerts).where(F.col("batch_id") < batch_id)
            found = found.join(told.select("tenant_id", "month"), ["tenant_id", "month"], "left_anti")
        found.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")
    new = added.select(*TOTAL_KEY, F.col("small").alias("base_small"), F.col("large").alias("base_large"))
    if stored is not None:
        new = stored.select(*new.columns).join(new.select(*TOTAL_KEY), TOTAL_KEY, "left_semi").unionByName(new)
    merged = new.groupBy(*TOTAL_KEY).agg(
        F.sum("base_small").cast(W.SUM_TYPE).alias("base_small"), F.sum("base_large").alias("base_large")
    )
    sinks.upsert(spark, table, merged, TOTAL_KEY, ["day"], batch_id=f"spend-{batch_id}", sort_cols=["tenant_id"])


def start(spark: SparkSession, source: DataFrame, root: str, checkpoint: str, rated: DataFrame,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the alert stream over log records; its checkpoint holds the log position."""
    stored = session.materialize(rated, "spend_rates")
    writer = source.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, root, stored)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, one per tenant and month."""
    if not sinks.path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA + ", batch_id long").parquet(f"{root}/alerts").select(*ALERT_COLUMNS)
