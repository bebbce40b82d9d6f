"""Incidents built from hand-made histories of findings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalbook.operators.incidents import incidents
from signalbook.plans import health


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 2, day, hour)


def _history(spark, rows):
    return spark.createDataFrame(rows, "run_id long, host string, ts timestamp, check string, severity string")


def _found(spark, rows):
    return {(r.host, r.check, r.first_run_id): (r.started_at, r.ended_at, r.runs, r.worst)
            for r in incidents(_history(spark, rows)).collect()}


def test_incident_spans_days_and_ends_with_the_next_good_finding(spark):
    rows = [(1, "a", _at(3, 1), "fans", "OK"), (2, "a", _at(3, 22), "fans", "WARN"), (3, "a", _at(4, 1), "fans", "CRIT"),
            (4, "a", _at(6, 1), "fans", "WARN"), (5, "a", _at(6, 2), "fans", "OK"), (6, "a", _at(6, 3), "fans", "OK"),
            (7, "a", _at(6, 4), "fans", "WARN")]
    assert _found(spark, rows) == {("a", "fans", 2): (_at(3, 22), _at(6, 2), 3, "CRIT"),
                                   ("a", "fans", 7): (_at(6, 4), None, 1, "WARN")}


def test_hosts_and_checks_do_not_mix_and_ties_follow_the_run(spark):
    rows = [(2, "a", _at(3, 1), "ssh", "OK"), (1, "a", _at(3, 1), "ssh", "CRIT"), (1, "a", _at(3, 1), "fans", "WARN"),
            (3, "A", _at(3, 0), "ssh", "CRIT"), (4, None, _at(3, 0), "ssh", "OK")]
    assert _found(spark, rows) == {("a", "ssh", 1): (_at(3, 1), _at(3, 1), 1, "CRIT"),
                                   ("a", "fans", 1): (_at(3, 1), None, 1, "WARN"),
                                   ("A", "ssh", 3): (_at(3, 0), None, 1, "CRIT")}


def test_no_findings_no_incidents(spark):
    assert _found(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_bad_finding_belongs_to_one_incident(spark, data_root, folder):
    found = health.health_incidents(spark, f"{data_root}/{folder}")
    bad = health.health_findings(spark, f"{data_root}/{folder}").where("severity <> 'OK'").count()
    assert found.agg(F.sum("runs")).first()[0] == bad > 0
    assert found.count() == found.select("check", "first_run_id").distinct().count()
