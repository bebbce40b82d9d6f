-- needs: _messages
, d AS (SELECT DISTINCT device, mp, session, direction, seq FROM m WHERE seq IS NOT NULL),
l AS (SELECT *, lag(seq) OVER (PARTITION BY device, mp, session, direction ORDER BY seq) AS prev FROM d)
SELECT device, mp, session, direction, prev + 1 AS first_missing, seq - 1 AS last_missing, seq - prev - 1 AS missing
FROM l WHERE seq - prev > 1
