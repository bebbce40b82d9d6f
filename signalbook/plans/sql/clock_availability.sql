-- needs: _clocks
, p AS (SELECT device, clock, ((ts_ns - 1738540800000000000)::HUGEINT * 20) // 2419200000000000 AS k,
               100.0 * count(*) FILTER (WHERE available) / count(*) AS a FROM c GROUP BY ALL)
SELECT device, clock, sum(a) / 20 AS availability_pct FROM p GROUP BY ALL
