"""Device health jobs over ``health_runs`` and ``command_output``: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbook.operators import health as H
from signalbook.operators import health_reports as R
from signalbook.operators import incidents as I
from signalbook.sources import sinks
from signalbook.sources.tables import read_table


def _runs(spark, data_dir) -> DataFrame:
    return H.run_texts(read_table(spark, data_dir, "health_runs"), read_table(spark, data_dir, "command_output"))


def merge_command_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: map from command label to its merged output text."""
    return H.merge_command_output(read_table(spark, data_dir, "command_output"))


def health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed uptime, temperatures, fans, port errors, drop text and time sync per successful run."""
    return H.health_metrics(_runs(spark, data_dir))


def health_findings(spark: SparkSession, data_dir: str, thresholds: H.Thresholds = H.DEFAULT_THRESHOLDS) -> DataFrame:
    """Graded findings per run (temperature, fans, ports, time sync; ssh for failed runs)."""
    return H.health_findings(H.graded_runs(_runs(spark, data_dir), thresholds))


def health_overall(spark: SparkSession, data_dir: str, thresholds: H.Thresholds = H.DEFAULT_THRESHOLDS) -> DataFrame:
    """Worst severity per run, coded OK 0, WARN 1, CRIT 2."""
    return H.health_overall(H.graded_runs(_runs(spark, data_dir), thresholds))


def health_incidents(spark: SparkSession, data_dir: str, thresholds: H.Thresholds = H.DEFAULT_THRESHOLDS) -> DataFrame:
    """When each check of each host began to fail and recovered, over how many runs, and the worst grade."""
    return I.incidents(I.check_history(H.graded_runs(_runs(spark, data_dir), thresholds)))


def fleet_health_check(spark: SparkSession, data_dir: str, thresholds: H.Thresholds = H.DEFAULT_THRESHOLDS,
                       out_dir: str | None = None) -> DataFrame:
    """Grade every run and write one nested JSON report per run (nulls kept). Returns the reports."""
    reports = H.health_reports(H.graded_runs(_runs(spark, data_dir), thresholds))
    path = sinks.new_run_dir(spark, "fleet_health_check", out_dir)
    sinks.write_json(reports, path)
    return sinks.read_json(spark, path, reports.schema)


def health_report_json(spark: SparkSession, data_dir: str, thresholds: H.Thresholds = H.DEFAULT_THRESHOLDS,
                       out_dir: str | None = None) -> DataFrame:
    """One nested JSON report per run, with typed metrics and worded findings; returns the reports read back."""
    reports = R.typed_reports(H.graded_runs(_runs(spark, data_dir), thresholds), thresholds)
    path = sinks.new_run_dir(spark, "health_report_json", out_dir)
    sinks.write_json(reports, path)
    return sinks.read_json(spark, path, reports.schema)
