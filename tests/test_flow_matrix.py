"""Traffic by every pair of dimensions, on hand-made packets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalbook.operators.flow_matrix import flow_matrix, groupings

SCHEMA = ("ts timestamp, direction string, src_ip string, dst_ip string, src_port int, dst_port int, ip_proto string, src_mac string, "
          "dst_mac string, vlan int, vport int, application string, bytes long")


def packet(second, direction, src, dst, vlan, vport, app, size):
    return (dt.datetime(2025, 2, 3, 0, 0, second, tzinfo=dt.timezone.utc), direction, src, dst, 1, 2, "tcp", "m", "n", vlan, vport, app, size)


@pytest.fixture
def packets(spark):
    return spark.createDataFrame([
        packet(0, "request", "a", "b", 5, None, "x", 10),
        packet(0, "response", "b", "a", None, 5, "x", 20),
        packet(1, "request", "a", "b", 5, None, None, 30),
        packet(1, "request", "a", "c", None, None, "X", 40)], SCHEMA)


def test_figures(packets):
    rows = {(r.dim_a, r.dim_b): tuple(r)[2:] for r in flow_matrix(packets).collect()}
    assert len(rows) == 136 and all(a <= b for a, b in rows)
    assert all(r[1:4] == (100, 4, 3) for r in rows.values())
    # groups, bytes, packets, flows, flows of each group, bytes of the largest group
    assert rows["talkers", "talkers"] == (2, 100, 4, 3, 3, 80)
    assert rows["clients", "clients"] == (1, 100, 4, 3, 3, 100)
    assert rows["conversations-bidirectional", "conversations-bidirectional"] == (2, 100, 4, 3, 3, 60)
    assert rows["applications", "applications"] == (3, 100, 4, 3, 4, 40)  # text is compared exactly, null is a group
    assert rows["vlans", "vports"] == (3, 100, 4, 3, 3, 40)  # 5 and null, null and 5, both null
    assert rows["time-minutes", "time-seconds"] == (2, 100, 4, 3, 4, 70)


def test_without_packets(packets):
    rows = flow_matrix(packets.limit(0)).collect()
    assert len(rows) == len(groupings()) == 136 and all(tuple(r)[2:] == (0,) * 6 for r in rows)


def test_copies_stay_where_their_packets_lie(packets):
    """Packets are copied for every grouping; shuffling the copies would take many times the input's disk."""
    plan = flow_matrix(packets)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "src_port" in line and ("pair" in line or "_groupingexpression" in line or "grain" in line or "spark_grouping_id" in line)]


def test_packets_are_summed_by_flow_once(packets):
    plan = flow_matrix(packets)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange" in line and "src_port" in line and "src_mac" in line.split("ENSURE_REQUIREMENTS")[0]]) == 1


def test_null_addresses_are_flows_of_their_own(packets):
    odd = packets.unionAll(packets.limit(1).withColumn("src_ip", F.lit(None).cast("string"))).unionAll(packets.limit(1).withColumn("dst_ip", F.lit(None).cast("string")))
    rows = flow_matrix(odd.unionAll(odd)).collect()
    assert len(rows) == 136 and {tuple(r)[3:6] for r in rows} == {(240, 12, 5)}
    assert {(r.dim_a, r.dim_b): r.groups for r in rows}["talkers", "talkers"] == 3


def test_flows_of_an_address_lie_together(packets, monkeypatch):
    """Flows dealt by hash would spread each group of an address over all tasks, with a row to move from each."""
    monkeypatch.setattr("signalbook.operators.flow_matrix.TASK_PACKETS", 1)
    plan = flow_matrix(packets)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(src_ip" in plan
