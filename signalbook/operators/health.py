"""Device health grading over a whole fleet's collected runs.

A run is one row of ``health_runs``; its command output rows carry (run_id, label, stdout, stderr).
Output text is merged per label, gathered into one small map per run (one entry per command), and
parsed and graded with column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.functions import health as H
from signalbook.functions.text import strip_ws

# Command label of each parsed output.
LABELS = {
    "uptime": "show uptime",
    "temps": "show environment temperature",
    "fans": "show environment fans",
    "ports": "show interfaces counters errors",
    "drops": "show interfaces counters drops",
    "ntp": "show ntp status",
    "clock": "show ptp status",
}

SEVERITY_CODE = {"OK": 0, "WARN": 1, "CRIT": 2}


@dataclass(frozen=True)
class Thresholds:
    max_temp_c: float = 80.0
    min_fan_rpm: int = 1500
    max_port_errors: int = 0
    time_sync_required: bool = True


DEFAULT_THRESHOLDS = Thresholds()


def merge_command_output(command_output: DataFrame) -> DataFrame:
    """Per run: map of command label to its merged text (trimmed stdout plus a marked stderr block)."""
    rows = command_output.dropDuplicates(["run_id", "label"])
    return rows.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("label"), H.merged_output(F.col("stdout"), F.col("stderr"))))).alias("outputs")
    )


def _text(raw: Column, key: str) -> Column:
    return F.coalesce(F.try_element_at(raw, F.lit(LABELS[key])), F.lit(""))


def metrics_columns(raw: Column) -> list[Column]:
    temps = H.temperatures(_text(raw, "temps"))
    fans = H.fan_speeds(_text(raw, "fans"))
    return [
        H.uptime_seconds(_text(raw, "uptime")).alias("uptime_seconds"),
        temps.alias("temps_c"),
        F.array_max(temps).alias("max_temp_c"),
        fans.alias("fan_rpms"),
        F.array_min(fans).alias("min_fan_rpm"),
        H.port_errors(_text(raw, "ports")).alias("port_errors"),
        (strip_ws(_text(raw, "drops")) != "").alias("drops_present"),
        H.time_sync_state(_text(raw, "ntp"), _text(raw, "clock")).alias("time_sync_ok"),
    ]


METRIC_COLUMNS = [
    "uptime_seconds", "temps_c", "max_temp_c", "fan_rpms", "min_fan_rpm", "port_errors", "drops_present", "time_sync_ok",
]


def run_texts(health_runs: DataFrame, command_output: DataFrame) -> DataFrame:
    """Every run with its label-to-text map (empty for failed runs or runs with no output)."""
    merged = merge_command_output(command_output)
    runs = health_runs.join(merged, "run_id", "left")
    empty = F.create_map().cast("map<string,string>")
    raw = F.when(F.col("error").isNull(), F.coalesce(F.col("outputs"), empty)).otherwise(empty)
    return runs.select("run_id", "host", "ts", "duration_ms", "error", raw.alias("raw"))


def health_metrics(runs: DataFrame) -> DataFrame:
    """Parsed metrics of each successful run (from :func:`run_texts`)."""
    ok = runs.where(F.col("error").isNull())
    return ok.select("run_id", "host", *metrics_columns(F.col("raw")))


def _finding(check: str, severity: Column, value: Column, message: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"), severity.alias("severity"), value.cast("string").alias("value"),
        message.alias("message"),
    )


def findings_column(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Array of graded findings from the metric columns of a successful run."""
    temp = F.col("max_temp_c")
    fan = F.col("min_fan_rpm")
    ports = F.col("port_errors")
    sync = F.col("time_sync_ok")
    temp_sev = F.when(temp.isNull(), "WARN").when(temp >= th.max_temp_c, "CRIT").otherwise("OK")
    fan_sev = F.when(fan.isNull() | (fan < th.min_fan_rpm), "WARN").otherwise("OK")
    port_sev = F.when(ports > th.max_port_errors, "WARN").otherwise("OK")
    sync_sev = F.when(sync.isNull(), "WARN").when(sync, "OK").otherwise("CRIT")
    items = [
        _finding("temperature", temp_sev, temp,
                 F.when(temp.isNull(), F.lit("No temperatures parsed")).otherwise(F.concat(F.lit("Max temp "), temp.cast("string"), F.lit("C")))),
        _finding("fans", fan_sev, fan,
                 F.when(fan.isNull(), F.lit("No fan speeds parsed")).otherwise(F.concat(F.lit("Min fan "), fan.cast("string"), F.lit(" rpm")))),
        _finding("ports", port_sev, ports, F.concat(F.lit("Port errors: "), ports.cast("string"))),
    ]
    if th.time_sync_required:
        items.append(_finding(
            "time_sync", sync_sev, F.lit(None),
            F.when(sync.isNull(), F.lit("Time sync could not be confirmed"))
            .when(sync, F.lit("Time sync healthy")).otherwise(F.lit("Time sync not synced or locked")),
        ))
    return F.array(*items)


def failure_findings() -> Column:
    return F.array(_finding("ssh", F.lit("CRIT"), F.lit(None), F.concat(F.lit("SSH failure: "), strip_ws(F.col("error")))))


def graded_runs(runs: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Every run with metrics, findings and overall grade; failed runs get one CRIT finding."""
    with_metrics = runs.select("*", *metrics_columns(F.col("raw")))
    findings = F.when(F.col("error").isNull(), findings_column(th)).otherwise(failure_findings())
    graded = with_metrics.withColumn("findings", findings)
    worst = F.array_max(F.transform("findings", lambda f: F.when(f["severity"] == "CRIT", 2).when(f["severity"] == "WARN", 1).otherwise(0)))
    overall = F.when(worst == 2, "CRIT").when(worst == 1, "WARN").otherwise("OK")
    return graded.withColumn("severity_code", F.coalesce(worst, F.lit(0)).cast("int")).withColumn("overall", overall)


def health_findings(graded: DataFrame) -> DataFrame:
    """One row per finding: run, host, check, severity and its deciding value as text."""
    return graded.select("run_id", "host", F.inline("findings")).select("run_id", "host", "check", "severity", "value")


def health_overall(graded: DataFrame) -> DataFrame:
    return graded.select("run_id", "host", "ts", "overall", "severity_code")


def _render(col: str, kind: str) -> Column:
    c = F.col(col)
    if kind == "array":
        return F.concat_ws(",", F.transform(c, lambda x: x.cast("string")))
    return c.cast("string")


def health_reports(graded: DataFrame) -> DataFrame:
    """One nested report per run: raw text, metrics as text, findings, overall grade and exit code."""
    kinds = {"temps_c": "array", "fan_rpms": "array"}
    entries = [F.struct(F.lit(m).alias("key"), _render(m, kinds.get(m, "scalar")).alias("value")) for m in METRIC_COLUMNS]
    metrics = F.when(F.col("error").isNull(), F.map_from_entries(F.array(*entries))).otherwise(
        F.create_map().cast("map<string,string>")
    )
    findings = F.transform("findings", lambda f: F.struct(f["severity"].alias("severity"), f["check"].alias("check"), f["message"].alias("message")))
    return graded.select(
        "run_id", "host", "ts", "duration_ms", "raw", metrics.alias("metrics"), findings.alias("findings"), "overall",
        F.col("severity_code").alias("exit_code"),
    )
