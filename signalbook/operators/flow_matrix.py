"""All traffic grouped by every flow dimension and every pair of them.

Copying each packet once for every grouping and shuffling the copies would take many times the input's disk.
So the packets are shuffled only three times: by minute for groupings by second or minute, by hour for those by
hour, and by five-tuple, after summing up each flow, for the rest. Packets are copied only where they then lie.
Groups with a time are complete there; of the others only one row for each group and task moves on. Flows are dealt
in ranges, which keeps those of one address together, so that few groups have rows in several tasks.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbook.operators.traffic import FIVE_TUPLE, flow_dimensions

FLOW = [*FIVE_TUPLE, "direction"]
TOTALS = ["bytes", "packets", "flows"]
#: Keys that do not follow from a flow and its direction.
STILL = ["src_mac", "dst_mac", "vlan", "vport", "application"]
TIMES = ["second", "minute", "hour"]
#: Packets for each task; all their copies should fit into its memory.
TASK_PACKETS = 50_000


def groupings() -> list[tuple[str, str, list[str]]]:
    """(dimension, dimension, key columns) of every dimension alone and of every pair, by name."""
    keys = {dimension: [name for name, _ in columns] for dimension, columns in flow_dimensions().items()}
    return [(a, b, list(dict.fromkeys([*keys[a], *keys[b]]))) for a, b in combinations_with_replacement(sorted(keys), 2)]


def _summed(packets: DataFrame, keys: list[str]) -> DataFrame:
    return packets.groupBy(*keys).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def _figures(rows: DataFrame, time: list[str], pairs: dict[int, list[str]]) -> DataFrame:
    """Figures of each grouping from rows that lie together by ``time``, or by five-tuple if that is empty."""
    columns = {name: column for keys in flow_dimensions().values() for name, column in keys}
    names = sorted({name for keys in pairs.values() for name in keys})
    text = F.array(*[(F.col(name) if name in rows.columns else columns[name]).cast("string") for name in names])
    wanted = F.array(*[F.struct(F.lit(i).alias("pair"), F.array(*[F.lit(names.index(k)) for k in keys]).cast("array<int>").alias("keys")) for i, keys in pairs.items()])
    # The texts are made in a step of their own: once for each row, not for each copy.
    copies = rows.select(*time, *FIVE_TUPLE, "bytes", "packets", text.alias("text")).select("*", F.explode(wanted).alias("wanted"))
    group = [F.col("wanted.pair"), F.transform("wanted.keys", lambda i: F.get("text", i)).alias("key")]
    held = copies.groupBy(*time, *FIVE_TUPLE, *group).agg(F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"))
    groups = held.groupBy(*time, "pair", "key").agg(F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("flows"))
    return groups.groupBy("pair").agg(F.count(F.lit(1)).alias("groups"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"),
                                            F.sum("flows").alias("group_flows"), F.max("bytes").alias("largest_bytes"))


def flow_matrix(packets: DataFrame) -> DataFrame:
    """(dim_a, dim_b, groups, bytes, packets, flows, group_flows, largest_bytes): a row for each grouping.

    A dimension alone is paired with itself. A null key is a group. ``flows`` counts each five-tuple once,
    ``group_flows`` once for each group. Without packets all figures are 0. ``packets`` is read several times.
    """
    pairs, tasks = groupings(), packets.count() // TASK_PACKETS + 1
    columns = {name: column for keys in flow_dimensions().values() for name, column in keys}
    keyed = packets.select(*FLOW, "bytes", *[columns[name].alias(name) for name in [*STILL, *TIMES]])

    flows = _summed(keyed, [*FLOW, *STILL]).repartitionByRange(tasks, *FIVE_TUPLE)
    hours = _summed(keyed.repartition(tasks, "hour"), [*FLOW, *STILL, "hour"])
    minutes = _summed(keyed.repartition(tasks, "minute"), [*FLOW, *STILL, *TIMES])
    parts: dict[str, dict[int, list[str]]] = {"flow": {}, "hour": {}, "minute": {}}
    for i, (_, _, keys) in enumerate(pairs):
        parts["minute" if {"second", "minute"} & {*keys} else "hour" if "hour" in keys else "flow"][i] = keys
    parts["flow"][len(pairs)] = []  # all traffic as one group, whose flows are the distinct ones
    figures = _figures(flows, [], parts["flow"]).unionAll(_figures(hours, ["hour"], parts["hour"])).unionAll(_figures(minutes, ["minute"], parts["minute"]))

    plan = packets.sparkSession.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate([*pairs, (None, None, [])])], "pair int, dim_a string, dim_b string")
    distinct = F.max(F.when(F.col("dim_a").isNull(), F.col("group_flows"))).over(Window.partitionBy())
    out = F.broadcast(plan).join(figures, "pair", "left").withColumn("flows", distinct).where("dim_a is not null")
    measures = ["groups", *TOTALS, "group_flows", "largest_bytes"]
    return out.select("dim_a", "dim_b", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures])


def require_totals(matrix: DataFrame, summary: DataFrame) -> None:
    """Fail if any grouping lost or repeated traffic: its totals must equal the ungrouped ``summary``."""
    expected = summary.select(*TOTALS).first()
    wrong = matrix.where(~F.coalesce(F.struct(*TOTALS) == F.struct(*[F.lit(expected[t]).cast("long").alias(t) for t in TOTALS]), F.lit(False)))
    found = wrong.select("dim_a", "dim_b", *TOTALS).take(5)
    if found:
        raise ValueError(f"groupings whose totals differ from {expected}: {found}")
