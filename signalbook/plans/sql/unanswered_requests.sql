-- needs: _messages
SELECT device, mp, session, count(*) AS unanswered, min(ts_ns) AS first_ts_ns FROM c
WHERE correlation_id IS NOT NULL AND latency_ns IS NULL GROUP BY ALL
