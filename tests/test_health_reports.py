"""Typed health reports, written as JSON and read back."""

import datetime as dt
import tempfile

from signalbook.plans import health


def test_layout_survives_json(spark):
    root = tempfile.mkdtemp(prefix="run-health-")
    at = dt.datetime(2025, 2, 3, 1, 2, 3, 900_000, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "h", at, 5, None), (2, "h", at, 6, ' no "route"\n'), (3, "é", at, 7, None)],
                          "run_id long, host string, ts timestamp, duration_ms long, error string").write.parquet(f"{root}/health_runs.parquet")
    outputs = {"show environment temperature": "cpu 81.5C, inlet 30C", "show environment fans": "fan 1 1400 rpm", "show interfaces counters errors": "eth0 errors: 3",
               "show ntp status": "synchronized", "made up": 'line\n"two" \\ ü'}
    spark.createDataFrame([(1, label, text, "") for label, text in outputs.items()], "run_id long, label string, stdout string, stderr string").write.parquet(
        f"{root}/command_output.parquet")
    got = {r.run_id: r for r in health.health_report_json(spark, root).collect()}
    assert got[1].ts_epoch == int(at.timestamp()) and got[1].raw["made up"] == 'line\n"two" \\ ü'
    assert got[1].metrics.temps_c == [81.5, 30.0] and got[1].metrics.max_temp_c == 81.5 and got[1].metrics.uptime_seconds is None
    first = [tuple(f) for f in got[1].findings]
    assert first[0] == ("CRIT", "temperature", "Max temp 81.5C exceeds threshold", 81.5, 80.0)
    assert first[1] == ("WARN", "fans", "Min fan 1400 rpm below threshold", 1400.0, 1500.0)
    assert [f[1] for f in first] == ["temperature", "fans", "ports", "time_sync"] and first[2][4] is None and first[3][3] is None
    assert [tuple(f) for f in got[2].findings] == [("CRIT", "ssh", 'SSH failure: no "route"', None, None)]
    assert got[2].raw == {} and set(got[2].metrics) == {None} and got[2].overall == "CRIT"
    assert [f.message for f in got[3].findings] == [
        "No temperatures parsed (update parser?)", "No fan RPMs parsed (update parser?)", "Port errors: 0", "Could not confirm time sync from output (update parser?)"]
    assert got[3].metrics.temps_c == [] and got[3].metrics.drops_raw_present is False


def test_grades_agree_with_the_fleet_check(spark, data_root):
    data = str(data_root / "sf0.01")
    typed = {r.run_id: (r.overall, [f.severity for f in r.findings]) for r in health.health_report_json(spark, data).collect()}
    plain = {r.run_id: (r.overall, [f.severity for f in r.findings]) for r in health.fleet_health_check(spark, data).collect()}
    assert typed == plain and len(typed) > 100
