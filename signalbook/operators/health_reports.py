"""Nested health reports with typed metrics and findings in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.operators.health import DEFAULT_THRESHOLDS, Thresholds

METRICS = {
    "uptime_seconds": ("uptime_seconds", "bigint"), "temps_c": ("temps_c", "array<double>"), "max_temp_c": ("max_temp_c", "double"),
    "fan_rpms": ("fan_rpms", "array<bigint>"), "min_fan_rpm": ("min_fan_rpm", "bigint"), "port_errors_total": ("port_errors", "bigint"),
    "drops_raw_present": ("drops_present", "boolean"), "time_sync_ok": ("time_sync_ok", "boolean"),
}


def _words(check: Column, severity: Column, number: Column) -> Column:
    """The message of a finding; tools that read the reports match on it."""
    bad = severity != "OK"
    temperature = F.when(number.isNull(), "No temperatures parsed (update parser?)").otherwise(
        F.concat(F.lit("Max temp "), number.cast("string"), F.lit("C"), F.when(bad, " exceeds threshold").otherwise("")))
    whole = number.cast("bigint").cast("string")
    fans = F.when(number.isNull(), "No fan RPMs parsed (update parser?)").otherwise(
        F.concat(F.lit("Min fan "), whole, F.lit(" rpm"), F.when(bad, " below threshold").otherwise("")))
    ports = F.concat(F.when(bad, "Port errors detected: ").otherwise("Port errors: "), whole)
    sync = F.when(severity == "OK", "Time sync appears healthy").when(severity == "CRIT", "Time sync indicates NOT synced/locked").otherwise(
        "Could not confirm time sync from output (update parser?)")
    return F.when(check == "temperature", temperature).when(check == "fans", fans).when(check == "ports", ports).when(check == "time_sync", sync)


def typed_reports(graded: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One report per run from graded runs. The metrics of a failed run are all null; a finding names the
    number that decided it and, where a limit of temperature or fan speed is broken, that limit."""
    ran = F.col("error").isNull()
    metrics = F.struct(*[F.when(ran, F.col(source)).cast(kind).alias(name) for name, (source, kind) in METRICS.items()])
    limits = F.create_map(F.lit("temperature"), F.lit(float(thresholds.max_temp_c)), F.lit("fans"), F.lit(float(thresholds.min_fan_rpm)))

    def finding(f: Column) -> Column:
        number = f["value"].cast("double")
        broken = (f["severity"] != "OK") & number.isNotNull()
        return F.struct(f["severity"].alias("severity"), f["check"].alias("check"),
                        F.coalesce(_words(f["check"], f["severity"], number), f["message"]).alias("message"),
                        number.alias("value"), F.when(broken, F.try_element_at(limits, f["check"])).alias("threshold"))

    return graded.select("run_id", "host", F.unix_seconds("ts").alias("ts_epoch"), "duration_ms", "raw", metrics.alias("metrics"),
                         F.transform("findings", finding).alias("findings"), "overall")
