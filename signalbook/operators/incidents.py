"""Incidents: unbroken series of bad findings of one check on one host.

Findings are first folded into segments of equal outcome within each day, so a host that is checked
all the time spreads over many tasks; only the segments of a host are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def check_history(graded: DataFrame) -> DataFrame:
    """(run_id, host, ts, check, severity) of graded runs; a successful run also passes the ``ssh`` check."""
    outcome = "array<struct<check:string,severity:string>>"
    findings = F.transform("findings", lambda f: F.struct(f["check"].alias("check"), f["severity"].alias("severity")))
    reached = F.array(F.struct(F.lit("ssh").alias("check"), F.lit("OK").alias("severity"))).cast(outcome)
    every = F.when(F.col("error").isNull(), F.concat(findings.cast(outcome), reached)).otherwise(findings.cast(outcome))
    return graded.select("run_id", "host", "ts", F.inline(every))


def _number(starts: Column, window) -> Column:
    return F.sum(starts.cast("int")).over(window)


def incidents(history: DataFrame) -> DataFrame:
    """One row per incident: its first run, when it began and ended, its findings and the worst grade.

    Findings of a host and check are ordered by time, then run. ``ended_at`` is the time of the next OK
    finding, null while the incident is open.
    """
    key = ["host", "check"]
    bad = F.col("severity") != "OK"
    rows = history.select(*key, "run_id", "ts", bad.alias("bad"), (F.col("severity") == "CRIT").alias("critical"),
                          F.floor(F.unix_micros("ts") / DAY_MICROS).alias("day"))
    in_day = Window.partitionBy(*key, "day").orderBy("ts", "run_id")
    turned = ~F.col("bad").eqNullSafe(F.lag("bad").over(in_day))
    segments = rows.withColumn("turned", turned).withColumn("segment", _number(F.col("turned"), in_day)).groupBy(
        *key, "day", "segment", "bad").agg(F.min(F.struct("ts", "run_id")).alias("first"), F.count("*").alias("runs"),
                                           F.max("critical").alias("critical"))

    in_order = Window.partitionBy(*key).orderBy("first")
    begins = F.col("bad") & ~F.coalesce(F.lag("bad").over(in_order), F.lit(False))
    numbered = segments.withColumn("begins", begins).withColumn("incident", _number(F.col("begins"), in_order))
    # An incident's number also covers the OK segments after it; the first of them ends it.
    found = numbered.where("incident > 0").groupBy(*key, "incident").agg(
        F.min(F.when(F.col("bad"), F.col("first"))).alias("first"),
        F.min(F.when(~F.col("bad"), F.col("first.ts"))).alias("ended_at"),
        F.sum(F.when(F.col("bad"), F.col("runs"))).alias("runs"),
        F.max(F.col("bad") & F.col("critical")).alias("critical"))
    return found.select(*key, F.col("first.run_id").alias("first_run_id"), F.col("first.ts").alias("started_at"), "ended_at",
                        "runs", F.when(F.col("critical"), "CRIT").otherwise("WARN").alias("worst"))
