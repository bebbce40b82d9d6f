"""Reply reading and flattening on small hand-built replies, odd rows included."""

import random

from pyspark.sql import functions as F

from signalbook.functions.vectors import decode_vector, scale_value
from signalbook.operators import replies as R
from signalbook.sources import export_csv as E
from signalbook.sources import replies as X

NS = f'xmlns:xsi="{X.XSI_NAMESPACE}"'

# Made-up replies for the test: a normal one with a nil bucket and a failed statistic, a whole
# request fault, an escaped device name, and one line that is not XML at all.
REPLIES = [
    f'<reply {NS} device="d1" mp="ch-a" from_ns="0" to_ns="7200000000000" width_s="3600">'
    '<stat name="latency" unit="ns" factor="1000">'
    '<bucket start_ns="0"><count>2</count><sum>3000</sum><max>2000</max></bucket>'
    '<bucket start_ns="3600000000000"><count>0</count><sum xsi:nil="true"/><max xsi:nil="true"/></bucket>'
    '<error xsi:nil="true"/></stat>'
    '<stat name="bogus"><error>no samples of this statistic at this point</error></stat>'
    '</reply>',
    f'<reply {NS} device="d2" mp="ch-b" width_s="3600"><fault><code>Client</code><reason>unknown point</reason></fault></reply>',
    f'<reply {NS} device="a&amp;b &lt;lab&gt;" mp="ch-c" width_s="60"><stat name="rate" factor="0">'
    '<bucket start_ns="60000000000"><count>1</count><sum>-1</sum><max>7</max></bucket><error xsi:nil="true"/></stat></reply>',
    "this is not a reply <reply",
]


def _replies(spark):
    return X.parse_xml_replies(spark.createDataFrame([(i, t) for i, t in enumerate(REPLIES)], "line_no int, xml string"),
                               "xml")


def test_decode_vector_gaps_and_junk(spark):
    df = spark.createDataFrame([("1 - 3",), ("",), (None,), ("  4   5 ",), ("x -",)], "v string")
    got = [r[0] for r in df.select(decode_vector(F.col("v"))).collect()]
    assert got == [[1, None, 3], [], [], [4, 5], [None, None]]


def test_scale_value_rules(spark):
    df = spark.createDataFrame([(1500, 1000), (7, 0), (7, None), (-1, 10), (None, 10)], "raw long, factor long")
    got = [r[0] for r in df.select(scale_value(F.col("raw"), F.col("factor"))).collect()]
    assert got == [1.5, 7.0, 7.0, None, None]


def test_xml_replies_are_typed_with_nil_as_null(spark):
    rows = {r["line_no"]: r for r in _replies(spark).collect()}
    first = rows[0]
    assert (first["_device"], first["_mp"], first["_width_s"]) == ("d1", "ch-a", 3600)
    lat, bogus = first["stat"]
    assert lat["_factor"] == 1000 and lat["error"] is None
    assert [(b["_start_ns"], b["count"], b["sum"], b["max"]) for b in lat["bucket"]] == [
        (0, 2, 3000, 2000), (3600000000000, 0, None, None)]
    assert bogus["bucket"] is None and bogus["error"] == "no samples of this statistic at this point"
    assert rows[1]["stat"] is None and rows[1]["fault"]["reason"] == "unknown point"
    assert rows[2]["_device"] == "a&b <lab>"
    assert rows[3]["_device"] is None and rows[3]["_corrupt_record"] == REPLIES[3]
    assert all(rows[i]["_corrupt_record"] is None for i in range(3))


def test_split_faults_keeps_errors_beside_point_and_stat(spark):
    data, faults = R.split_faults(_replies(spark))
    got = sorted((r["device"], r["mp"], r["stat"], r["start_ns"], r["sum"], r["sum_scaled"]) for r in data.collect())
    assert got == [
        ("a&b <lab>", "ch-c", "rate", 60000000000, -1, None),
        ("d1", "ch-a", "latency", 0, 3000, 3.0),
        ("d1", "ch-a", "latency", 3600000000000, None, None),
    ]
    f = sorted(((r["device"] or ""), (r["stat"] or ""), r["error"]) for r in faults.collect())
    assert f == [("", "", "unparsable reply: " + REPLIES[3]), ("d1", "bogus", "no samples of this statistic at this point"),
                 ("d2", "", "Client: unknown point")]
    both = R.data_and_faults(_replies(spark))
    assert both.where("kind = 'data'").count() == 3 and both.where("kind = 'fault'").count() == 3


def test_unpack_series_gaps_trailing_and_scaling(spark):
    packed = spark.createDataFrame(
        [("d", "m", "s", 100, 60, 10, "10 - 30", 5), ("d", "m", "t", 0, 60, 0, "", 2), ("d", "m", "u", 0, 60, None, "-1 4", None)],
        "device string, mp string, stat string, start_ns long, width_s int, factor long, values string, n_buckets int",
    )
    got = sorted(tuple(r) for r in R.unpack_series(packed).collect())
    w = 60_000_000_000
    assert got == [
        ("d", "m", "s", 0, 100, 100 + w, 10, 1.0), ("d", "m", "s", 1, 100 + w, 100 + 2 * w, None, None),
        ("d", "m", "s", 2, 100 + 2 * w, 100 + 3 * w, 30, 3.0), ("d", "m", "s", 3, 100 + 3 * w, 100 + 4 * w, None, None),
        ("d", "m", "s", 4, 100 + 4 * w, 100 + 5 * w, None, None),
        ("d", "m", "t", 0, 0, w, None, None), ("d", "m", "t", 1, w, 2 * w, None, None),
        ("d", "m", "u", 0, 0, w, -1, None), ("d", "m", "u", 1, w, 2 * w, 4, 4.0),
    ]


def test_flatten_tag_tree_parent_first(spark):
    tree = spark.createDataFrame(
        [("q", "EMEA", [5.0, 50.0], [("London", [3.0, 30.0], [("s1", "dev1", [1.0, 10.0]), ("s2", "dev2", [2.0])]),
                                     (None, [2.0, 20.0], [])]),
         ("q", None, [1.0], [])],
        "stat string, name string, values array<double>, "
        "groups array<struct<name:string, values:array<double>, sessions:array<struct<name:string, device:string, values:array<double>>>>>",
    )
    flat = R.flatten_tag_tree(tree, ["stat"], ["groups", "sessions"], ["n", "total"])
    rows = [tuple(r) for r in flat.orderBy("stat", "name_1", "node_path").collect()]
    assert rows == [
        ("q", 1, None, None, None, None, 1.0, None, [0]),
        ("q", 1, "EMEA", None, None, None, 5.0, 50.0, [0]),
        ("q", 2, "EMEA", "London", None, None, 3.0, 30.0, [0, 0]),
        ("q", 3, "EMEA", "London", "s1", "dev1", 1.0, 10.0, [0, 0, 0]),
        ("q", 3, "EMEA", "London", "s2", "dev2", 2.0, None, [0, 0, 1]),
        ("q", 2, "EMEA", None, None, None, 2.0, 20.0, [0, 1]),
    ]


def _blocks(texts, size):
    rows = []
    for eid, text in texts.items():
        for b in range(0, max(len(text), 1), size):
            rows.append((eid, b // size, text[b:b + size]))
    return rows


def test_reassemble_lines_matches_plain_split(spark):
    rnd = random.Random(7)
    texts = {}
    for e in range(12):
        lines = ["".join(rnd.choice("ab,1 ") for _ in range(rnd.choice([0, 1, 3, 9, 40]))) for _ in range(rnd.randint(1, 30))]
        text = "\n".join(lines) + ("\n" if e % 2 else "")
        texts[f"e{e}"] = text
    texts["one-long-line"] = "x" * 100
    texts["only-newlines"] = "\n\n\n"
    for size in (1, 4, 7, 64):
        blocks = spark.createDataFrame(_blocks(texts, size), "export_id string, block_no long, text string")
        got = E.reassemble_lines(blocks, group_blocks=3).orderBy("export_id", "line_block", "line_piece").collect()
        by_export = {}
        for r in got:
            by_export.setdefault(r["export_id"], []).append(r["line"])
        want = {e: [ln for ln in t.split("\n") if ln != ""] for e, t in texts.items()}
        want = {e: v for e, v in want.items() if v}
        assert by_export == want, size


def test_parse_lines_skips_header_and_comments(spark):
    text = "# exported\nid,name,n\n1,a,10\n2,\"b,c\",\n3,d,x"
    blocks = spark.createDataFrame(_blocks({"e": text}, 5), "export_id string, block_no long, text string")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("n", T.LongType())])
    rows = E.parse_lines(E.reassemble_lines(blocks), schema, header="id,name,n").orderBy("line_block", "line_piece")
    assert [(r["id"], r["name"], r["n"]) for r in rows.collect()] == [(1, "a", 10), (2, "b,c", None), (3, "d", None)]


def test_flatten_vectors_pads_shorter_vectors(spark):
    df = spark.createDataFrame([("a", "0 60 120", "60 120", "5 - 7"), ("b", "", "", "")],
                               "k string, starts string, ends string, vals string")
    rows = sorted(tuple(r) for r in R.flatten_vectors(df, ["k"], ["starts", "ends", "vals"]).collect())
    assert rows == [("a", 0, 0, 60, 5), ("a", 1, 60, 120, None), ("a", 2, 120, None, 7)]


def test_point_filter_forms(spark):
    import pytest

    from signalbook.functions.points import parse_point, point_filter

    assert parse_point("probe-n01:ord-gw-a") == ("probe-n01", "ord-gw-a")
    assert parse_point("a:b:c") == ("a", "b:c")
    assert parse_point("ord-gw-a") == (None, "ord-gw-a")
    df = spark.createDataFrame([("d1", "x"), ("d2", "x"), ("d1", "y"), ("d2", "y:z")], "device string, mp string")
    def keep(*a, **k):
        return sorted(tuple(r) for r in df.where(point_filter(*a, **k)).collect())

    assert keep(["x"]) == [("d1", "x"), ("d2", "x")]
    assert keep(["d2:y:z", "d1:y"]) == [("d1", "y"), ("d2", "y:z")]
    assert keep(["x", "y"], device="d1") == [("d1", "x"), ("d1", "y")]
    with pytest.raises(ValueError):
        point_filter(["d1:x"], device="d1")


def test_whole_documents_read_like_reply_lines(spark):
    import tempfile
    from pathlib import Path

    root = Path(tempfile.mkdtemp(prefix="run-xmldoc-"))
    good = REPLIES[:3]
    body = "\n".join(r.replace(f" {NS}", "") for r in good)
    (root / "replies.xml").write_text(f'<?xml version="1.0"?>\n<replies {NS}>\n{body}\n</replies>\n')
    from_files = X.read_xml_replies(spark, str(root)).drop("_corrupt_record")
    lines = spark.createDataFrame([(t,) for t in good], "xml string")
    from_lines = X.parse_xml_replies(lines, "xml").drop("_corrupt_record")
    assert from_files.schema == from_lines.schema
    assert sorted(from_files.collect(), key=str) == sorted(from_lines.collect(), key=str)


def test_counts_are_not_scaled(spark):
    df = spark.createDataFrame([(1500, 1000, True), (1500, 1000, False), (1500, 1000, None)],
                               "raw long, factor long, is_count boolean")
    got = [r[0] for r in df.select(scale_value(F.col("raw"), F.col("factor"), F.col("is_count"))).collect()]
    assert got == [1500.0, 1.5, 1.5]
