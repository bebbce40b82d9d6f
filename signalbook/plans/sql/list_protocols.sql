-- needs: _messages
SELECT protocol, count(*) AS n_messages, list_sort(list(DISTINCT mp)) AS mps FROM m GROUP BY ALL
