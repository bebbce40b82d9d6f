"""Statistics requests as users type them: points by name, times as text or epoch numbers.

All requests of a list are answered in one pass over the samples. The list is small and is sent to every
task; a sample counts in each request that covers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbook.functions.time import normalize_time
from signalbook.operators.series import SERIES, scalar_values
from signalbook.sources.tables import clean_samples

EXAMPLES = (
    (1, "ord-gw-a", "2025-02-10 00:00:00", "2025-02-17 00:00:00"),
    (2, "probe-n01:ord-gw-a,probe-n02:risk-link", "1739145600", "1740000000"),
    (3, "drop-copy", "1739145600000000000", "2025-02-24 12:30:00"),
    (4, "admin-net", "yesterday", "2025-02-12 00:00:00"),
    (5, "risk-link", "2025-02-12 00:00:00", "1739145600"),
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``start_ns``, ``end_ns`` and ``error``: 'invalid time', 'invalid range' or null.

    Times are UTC text (``YYYY-MM-DD HH:MM:SS``) or whole epoch numbers, in seconds or else nanoseconds.
    """
    timed = requests.select("request", "points", normalize_time(F.col("start")).alias("start_ns"), normalize_time(F.col("end")).alias("end_ns"))
    error = F.when(F.col("start_ns").isNull() | F.col("end_ns").isNull(), "invalid time").when(F.col("start_ns") >= F.col("end_ns"), "invalid range")
    return timed.withColumn("error", error)


def requested_points(requests: DataFrame) -> DataFrame:
    """One row per request and point name: on which devices it is wanted, all if ``everywhere``.

    ``points`` lists names, which mean every device, and ``device:name``, separated by commas.
    """
    typed = requests.select("request", "start_ns", "end_ns", F.explode(F.split("points", ",")).alias("point")).withColumn("point", F.trim("point"))
    colon = F.instr("point", ":")
    named = typed.select("request", "start_ns", "end_ns", F.when(colon > 0, F.substring_index("point", ":", 1)).alias("device"),
                         F.expr("substring(point, instr(point, ':') + 1)").alias("mp"))
    return named.groupBy("request", "start_ns", "end_ns", "mp").agg(
        F.collect_set("device").alias("devices"), F.bool_or(F.col("device").isNull()).alias("everywhere"))


def answer_requests(requests: DataFrame, samples: DataFrame, stat_defs: DataFrame) -> DataFrame:
    """One row per request, point and statistic with a sample in the range, and one per unusable request.

    ``requests`` comes from :func:`parse_requests`. Values are reduced and scaled as the catalogue says.
    """
    points = requested_points(requests.where(F.col("error").isNull()))
    span = points.agg(F.min("start_ns"), F.max("end_ns"), F.collect_set("mp")).first()
    covered = samples.where((F.col("ts_ns") >= F.lit(span[0])) & (F.col("ts_ns") < F.lit(span[1])) & F.col("mp").isin(span[2]))
    wanted = points.withColumnRenamed("mp", "point")
    s = clean_samples(covered, None, keep_missing=True)
    hit = (s.mp == wanted.point) & (s.ts_ns >= wanted.start_ns) & (s.ts_ns < wanted.end_ns) & (
        wanted.everywhere | F.array_contains(wanted.devices, s.device))
    period = ["request", "start_ns", "end_ns"]
    values = scalar_values(s.join(F.broadcast(wanted), hit), stat_defs, [*period, *SERIES])  # a row for each point typed
    answers = values.select("request", *SERIES, "start_ns", "end_ns", "value", "unit", F.lit(None).cast("string").alias("error"))
    return answers.unionByName(requests.where(F.col("error").isNotNull()).select("request", "error"), allowMissingColumns=True)
