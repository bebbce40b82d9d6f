-- needs: _live
, pr AS (SELECT *, lag(stamp_s) OVER (PARTITION BY feed, mp, stat, aspect ORDER BY stamp_s, ord) AS prev FROM lp),
em AS (SELECT ord, least(greatest((stamp_s - prev) // period_s, 0), 8, n_points) AS m FROM pr WHERE prev IS NOT NULL),
cu AS (SELECT feed, mp, stat, aspect, start_s, end_s, value FROM pt JOIN em USING (ord) WHERE i IS NOT NULL AND i >= n_points - m)
SELECT * FROM cu QUALIFY row_number() OVER (PARTITION BY feed, mp, stat, aspect ORDER BY start_s) <= 100
