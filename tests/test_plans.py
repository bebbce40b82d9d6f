"""Plans read only what they need: range filters reach the Parquet scan and no Python runs."""

from signalbook.plans import statistics, traffic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_scan(spark, data_root):
    plan = _plan(statistics.distribution_series(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(ts_ns), GreaterThanOrEqual(ts_ns," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_packet_scan_is_pruned(spark, data_root):
    plan = _plan(traffic.peak_rates(spark, str(data_root / "sf0.01")))
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_exact_distribution_needs_no_shuffle_on_the_id_alone(spark, data_root):
    plan = _plan(statistics.distribution_series(spark, str(data_root / "sf0.01")))
    assert "hashpartitioning(id#" not in plan
    assert "SortAggregate" not in plan


def test_copies_are_not_removed_where_they_cannot_matter(spark, data_root):
    data = str(data_root / "sf0.01")
    for job in (statistics.violation_series, statistics.violation_summary, statistics.series_availability):
        assert "hashpartitioning(id#" not in _plan(job(spark, data)), job.__name__


def test_series_of_a_partial_last_bucket_keeps_its_grid(spark):
    from signalbook.functions.time import TimeRange
    from signalbook.operators import series

    late = spark.createDataFrame([("d", "m", "s", 9_000 * 10**9, 5)], "device string, mp string, stat string, ts_ns long, value long")
    grid = series.fill_time_grid(late, TimeRange(0, 10_000), 3600).collect()
    assert sorted((r.bucket_index, r.total) for r in grid) == [(0, None), (1, None)]


def test_grid_rows_are_spread_over_partitions(spark, data_root):
    df = statistics.fill_time_grid(spark, str(data_root / "sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_exact_distribution_shuffles_the_samples_once(spark, data_root):
    df = statistics.distribution_series(spark, str(data_root / "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet [id#") == 1
    assert "ReusedExchange" in final


def test_gap_finder_clusters_the_messages_once(spark, data_root):
    df = traffic.message_gaps(spark, str(data_root / "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    clustering = [ln for ln in final.splitlines() if "REPARTITION_BY_COL" in ln and "hashpartitioning(device#" in ln]
    assert len(clustering) == 1
    assert final.count("FileScan parquet") == 1


def test_export_lines_are_joined_after_one_shuffle_of_the_blocks(spark):
    from signalbook.sources.export_csv import reassemble_lines

    # Made-up export text: lines within a block, across blocks and across groups of blocks.
    text = "ab\ncdefghijklmnopq\nr\n\nst\nuvwxyz"
    blocks = spark.createDataFrame([("x", i // 3, text[i : i + 3]) for i in range(0, len(text), 3)], "export_id string, block_no long, text string")
    lines = reassemble_lines(blocks, group_blocks=2)
    assert [r.line for r in lines.orderBy("line_block", "line_piece").collect()] == [line for line in text.split("\n") if line]
    lines.collect()
    shuffles = [ln for ln in _plan(lines).split("== Initial Plan ==")[0].splitlines() if "+- Exchange hashpartitioning(" in ln]
    assert len(shuffles) == 2  # the blocks' edges, then what crosses groups
