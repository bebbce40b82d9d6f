-- needs: _packets
SELECT application, count(*) AS packets, sum(bytes) AS bytes FROM p WHERE application IS NOT NULL GROUP BY ALL
