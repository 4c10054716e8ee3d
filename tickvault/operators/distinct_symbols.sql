-- Each list's distinct provider-form symbols with first position and first-seen rank.
WITH firsts AS (
  SELECT list_name, replace(symbol, '.', '-') AS symbol, min(pos) AS first_pos
  FROM watchlist
  WHERE symbol IS NOT NULL AND replace(symbol, '.', '-') <> ''
  GROUP BY 1, 2
)
SELECT list_name, symbol, first_pos,
       row_number() OVER (PARTITION BY list_name ORDER BY first_pos) - 1 AS rank
FROM firsts
