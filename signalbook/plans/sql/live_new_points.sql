-- needs: _live
, f AS (SELECT feed, mp, stat, aspect, start_s, arg_min({'e': end_s, 'v': value}, (stamp_s, ord)) AS p
        FROM pt WHERE start_s IS NOT NULL GROUP BY ALL)
SELECT feed, mp, stat, aspect, start_s, p.e AS end_s, p.v AS value FROM f
