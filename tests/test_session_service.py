"""Daily service per session on hand-made messages."""

import datetime as dt

from pyspark.sql import functions as F

from signalbook.operators.records import message_gaps, session_service

DAY = 86_400 * 10**9
SCHEMA = "packet_id long, message_index int, ts_ns long, device string, mp string, session string, direction string, seq long, correlation_id string"


def test_losses_and_latency_by_day(spark):
    at = lambda day, second: day * DAY + second * 10**9
    rows = [
        (at(1, 86399), "p", "s", "request", 1, "a"), (at(2, 0), "p", "s", "response", 1, "a"),  # answered after midnight
        (at(1, 10), "p", "s", "request", 5, "b"),  # 2 to 4 are lost; 5 came first on day 1
        (at(3, 10), "p", "s", "request", 5, None),
        (at(3, 20), "p", "s", "response", 9, None),  # 2 to 8 of the other direction
        (at(3, 30), "q", "s", "request", 900_000, "c"), (at(3, 31), "q", "s", "response", 7, "c"),
        (at(4, 0), "q", "s", "request", 1, None),  # late, long before the number above
        (at(4, 0), "q", "S", "request", None, None),
    ]
    messages = spark.createDataFrame([(i, 0, t, "d", mp, session, way, seq, c) for i, (t, mp, session, way, seq, c) in enumerate(rows)], SCHEMA)
    sessions = spark.createDataFrame([("s", {"firm": " Firm "}), ("t", {"firm": "x"})], "session string, tags map<string,string>")
    got = {(r.session, (r.day - dt.date(1970, 1, 1)).days): tuple(r)[2:] for r in session_service(messages, sessions, chunk=4).collect()}
    assert got == {
        # firm, messages, requests, unanswered, missing, p50, p99.9
        ("s", 1): (" Firm ", 2, 2, 1, 3, 10**9, 10**9),
        ("s", 2): (" Firm ", 1, 0, 0, 0, None, None),
        ("s", 3): (" Firm ", 4, 2, 0, 7 + 899_998, 10**9, 10**9),
        ("s", 4): (" Firm ", 1, 1, 0, 0, None, None),
        ("S", 4): (None, 1, 1, 0, 0, None, None),
    }
    assert message_gaps(messages).agg(F.sum("missing")).first()[0] == sum(r[4] for r in got.values())
    assert session_service(messages.limit(0), sessions).collect() == []
