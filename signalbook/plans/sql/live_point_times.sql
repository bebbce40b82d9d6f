-- needs: _live
SELECT feed, mp, stat, aspect, stamp_s, i, start_s, end_s, value FROM pt
