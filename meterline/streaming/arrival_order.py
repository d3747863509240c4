"""Arrival order for streams whose records are delivered late or out of turn.

The streams judge each record by those that arrived before it, so they need
``(received_at, seq)`` order from one micro-batch to the next. Here records wait
until the newest arrival seen is ``wait_seconds`` past their own; by then
everything earlier has been delivered, and they are released together. A record
delivered later still goes out with the next release, as it would without a
buffer; none is dropped.

Releases are numbered without gaps and take the place of batch ids. A batch
that is retried releases the same records under the same number, so steps that
write by batch id stay repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import session
from meterline.sources.sinks import path_exists

_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class ArrivalBuffer:
    """A ``foreachBatch`` function that passes records on to ``process(rows, number)`` in arrival order."""

    def __init__(self, process: Callable[[DataFrame, int], None], root: str, wait_seconds: int = 0):
        self.process, self.wait_seconds = process, int(wait_seconds)
        self.rows, self.marks, self.finished = (f"{root.rstrip('/')}/{name}" for name in ("rows", "marks", "finished"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = session.prepare(batch.sparkSession), f"{self.rows}/batch_id={batch_id}"
        newest, number, held = self._after(spark, batch_id - 1)
        (batch if held is None else held.unionByName(batch)).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
        newest = rows.agg(
            F.date_format(F.greatest(F.max("received_at"), F.lit(newest).cast("timestamp")), _MICROS).alias("newest")
        ).first()["newest"]
        number = self._release(rows.where(F.col("received_at") <= self._limit(F.lit(newest), self.wait_seconds)), number)
        self._mark(spark, f"{self.marks}/batch_id={batch_id}", newest, number)

    def finish(self, spark: SparkSession) -> None:
        """Release what still waits. For a stopped stream whose source has delivered everything."""
        session.prepare(spark)
        if not path_exists(spark, self.marks):
            return
        last = spark.read.parquet(self.marks).agg(F.max("batch_id").alias("last")).first()["last"]
        newest, number, held = self._after(spark, last)
        if held is not None:
            self._mark(spark, f"{self.finished}/batch_id={last}", newest, self._release(held, number))

    def _after(self, spark: SparkSession, batch_id: int) -> tuple[str | None, int, DataFrame | None]:
        """The newest arrival, the next release's number and the waiting records after a batch."""
        finished = path_exists(spark, f"{self.finished}/batch_id={batch_id}/_SUCCESS")
        path = f"{self.finished if finished else self.marks}/batch_id={batch_id}"
        if not finished and not path_exists(spark, path):
            return None, 0, None
        mark = spark.read.parquet(path).first()
        limit = self._limit(F.lit(mark["newest"]), mark["wait_seconds"])
        held = None if finished else spark.read.parquet(f"{self.rows}/batch_id={batch_id}").where(F.col("received_at") > limit)
        return mark["newest"], mark["number"], held

    def _release(self, rows: DataFrame, number: int) -> int:
        if rows.isEmpty():
            return number
        self.process(rows, number)
        return number + 1

    def _mark(self, spark: SparkSession, path: str, newest: str | None, number: int) -> None:
        row = [(newest, number, self.wait_seconds)]
        spark.createDataFrame(row, "newest string, number long, wait_seconds long").write.mode("overwrite").parquet(path)

    @staticmethod
    def _limit(newest, wait_seconds: int):
        return newest.cast("timestamp") - F.make_dt_interval(secs=F.lit(wait_seconds))
