-- needs: _samples
, b AS (SELECT device, mp, stat, (ts_ns - 1738540800000000000) // 3600000000000 AS i, sum(v) AS t
        FROM s WHERE v IS NOT NULL GROUP BY ALL)
SELECT device, mp, stat, count(*) AS n_buckets, min(t) AS min_total, avg(t) AS mean_total, max(t) AS max_total, sum(t) AS total
FROM b GROUP BY ALL
