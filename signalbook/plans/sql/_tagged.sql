-- shared prefix: samples with a session in range, once per id, with region and desk tags
WITH s AS (
  SELECT *, CASE WHEN value IS NOT NULL AND value <> -1 THEN value END AS v FROM samples
  WHERE ts_ns >= 1738540800000000000 AND ts_ns < 1740960000000000000 AND session IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id) = 1),
t AS (SELECT s.*, ss.tags['region'] AS region, ss.tags['desk'] AS desk, ss.tags AS tags FROM s LEFT JOIN sessions ss USING (session)),
r AS (
  SELECT CAST(3 - grouping(region) - grouping(desk) - grouping(session) AS INTEGER) AS level, region, desk, session,
         sum(v) FILTER (WHERE stat = 'msg_count') AS msg_total, avg(v) FILTER (WHERE stat = 'latency_ns') AS latency_mean
  FROM t GROUP BY ROLLUP (region, desk, session))
