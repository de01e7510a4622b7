"""Sessions of requests: what one client does before it falls silent for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.functions.times import parse_datetime

GAP_SECONDS = 1800
# Short enough for one task to hold the busiest client's requests, long enough to leave few parts to join.
STRETCH = "5 minutes"


def client_requests(logs: DataFrame) -> DataFrame:
    """The distinct log records with a client address and a real time: id, ip, url, level, ts and the ``stretch`` of time around ts.

    What one client requests in one stretch is shuffled to one place, where copies are dropped and ``client_sessions``
    goes on. Copies are told by a hash of the url, so the url itself is only shuffled for callers that use it.
    """
    requests = logs.select("id", "ip", "url", F.xxhash64("url").alias("_page"), "level", parse_datetime(F.col("times")).alias("ts"))
    requests = requests.filter("ip IS NOT NULL AND ts IS NOT NULL").withColumn("stretch", F.window("ts", STRETCH)["start"])
    copies = Window.partitionBy("ip", "stretch", "ts", "id", "level", "_page").orderBy("ts")
    return requests.repartition("ip", "stretch").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy", "_page")


def _starts(time: Column, previous: Column, gap_seconds: int) -> Column:
    """1 where more than the gap lies between a time and the one before it, or none is before it."""
    silent = time - previous > F.make_dt_interval(secs=F.lit(gap_seconds))
    return F.when(previous.isNull() | silent, 1).otherwise(0)


def client_sessions(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per client and session: ip, started, ended, requests, errors.

    Requests are first put together within each stretch of time, and the parts are joined where they touch. So the
    busiest address costs a task one stretch's requests, and the last step sees at most one part for each stretch and
    each silence, however many requests there are.
    """
    totals = [F.sum("requests").alias("requests"), F.sum("errors").alias("errors")]

    in_stretch = Window.partitionBy("ip", "stretch").orderBy("ts")
    parts = (
        requests.withColumn("start", _starts(F.col("ts"), F.lag("ts").over(in_stretch), gap_seconds))
        .withColumn("part", F.sum("start").over(in_stretch))
        .groupBy("ip", "stretch", "part").agg(
            F.min("ts").alias("started"), F.max("ts").alias("ended"),
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("level") == "error").alias("errors"),
        )
    )
    by_time = Window.partitionBy("ip").orderBy("started")
    return (
        parts.withColumn("start", _starts(F.col("started"), F.lag("ended").over(by_time), gap_seconds))
        .withColumn("session", F.sum("start").over(by_time))
        .groupBy("ip", "session").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), *totals)
        .drop("session")
    )
