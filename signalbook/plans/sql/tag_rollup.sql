-- needs: _tagged
SELECT * FROM r WHERE level > 0
