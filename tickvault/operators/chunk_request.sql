-- Request text per chunk of 50: symbols joined by one space in slot order.
WITH firsts AS (
  SELECT list_name, replace(symbol, '.', '-') AS symbol, min(pos) AS first_pos
  FROM watchlist
  WHERE symbol IS NOT NULL AND replace(symbol, '.', '-') <> ''
  GROUP BY 1, 2
), ranked AS (
  SELECT list_name, symbol, row_number() OVER (PARTITION BY list_name ORDER BY first_pos) - 1 AS rank FROM firsts
)
SELECT list_name, rank // 50 AS chunk_no, string_agg(symbol, ' ' ORDER BY rank) AS tickers, count(*) AS n_symbols
FROM ranked
GROUP BY 1, 2
