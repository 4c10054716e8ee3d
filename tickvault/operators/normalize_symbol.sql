-- Every watchlist symbol with each '.' replaced by '-'.
SELECT entry_id, replace(symbol, '.', '-') AS symbol FROM watchlist
