-- needs: _messages
, days AS (SELECT session, DATE '1970-01-01' + (ts_ns // 86400000000000)::INTEGER AS day, count(*) AS messages,
    count(*) FILTER (WHERE direction = 'request') AS requests FROM m GROUP BY ALL),
q AS (SELECT session, DATE '1970-01-01' + (ts_ns // 86400000000000)::INTEGER AS day, latency_ns FROM c WHERE correlation_id IS NOT NULL),
un AS (SELECT session, day, count(*) AS unanswered FROM q WHERE latency_ns IS NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY session, day ORDER BY latency_ns) AS r, count(*) OVER (PARTITION BY session, day) AS n
  FROM q WHERE latency_ns IS NOT NULL),
lat AS (SELECT session, day, max(latency_ns) FILTER (WHERE r = (50 * n + 99) // 100) AS p50,
    max(latency_ns) FILTER (WHERE r = (999 * n + 999) // 1000) AS p99_9 FROM rk GROUP BY ALL),
d AS (SELECT device, mp, session, direction, seq, min(ts_ns) AS ts_ns FROM m WHERE seq IS NOT NULL GROUP BY ALL),
l AS (SELECT *, seq - lag(seq) OVER (PARTITION BY device, mp, session, direction ORDER BY seq) - 1 AS missing FROM d),
g AS (SELECT session, DATE '1970-01-01' + (ts_ns // 86400000000000)::INTEGER AS day, sum(missing)::BIGINT AS missing FROM l WHERE missing > 0 GROUP BY ALL)
SELECT days.session, days.day, s.tags['firm'] AS firm, messages, requests, coalesce(unanswered, 0) AS unanswered,
  coalesce(missing, 0) AS missing, p50 AS latency_p50, p99_9 AS latency_p99_9
FROM days LEFT JOIN un USING (session, day) LEFT JOIN g USING (session, day) LEFT JOIN lat USING (session, day) LEFT JOIN sessions s USING (session)
