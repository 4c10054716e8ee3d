-- Each list's distinct symbols cut into chunks of 50 in first-seen order.
WITH firsts AS (
  SELECT list_name, replace(symbol, '.', '-') AS symbol, min(pos) AS first_pos
  FROM watchlist
  WHERE symbol IS NOT NULL AND replace(symbol, '.', '-') <> ''
  GROUP BY 1, 2
), ranked AS (
  SELECT list_name, symbol, row_number() OVER (PARTITION BY list_name ORDER BY first_pos) - 1 AS rank FROM firsts
)
SELECT list_name, symbol, rank // 50 AS chunk_no, rank % 50 AS slot FROM ranked
