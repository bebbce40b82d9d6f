-- needs: _messages
, t AS (SELECT protocol, list_sort(list(DISTINCT msg_type)) AS message_types FROM m GROUP BY ALL),
f AS (SELECT protocol, list_sort(list(DISTINCT k)) AS fields FROM (SELECT protocol, unnest(map_keys(fields)) AS k FROM m WHERE fields IS NOT NULL) GROUP BY ALL)
SELECT t.protocol, message_types, coalesce(fields, []) AS fields FROM t LEFT JOIN f USING (protocol)
