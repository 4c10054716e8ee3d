-- The watchlist in entry_id order with a 0-based row index; empty text reads back as null.
SELECT row_number() OVER (ORDER BY entry_id) - 1 AS "index", entry_id,
       nullif(list_name, '') AS list_name, pos, nullif(symbol, '') AS symbol
FROM watchlist
