-- Per request: distinct tickers asked, symbols returned, bars, and bars holding a value.
WITH b AS (
  SELECT f.fetch_id, coalesce(f.e.symbol, split_part(r.tickers, ' ', 1)) AS symbol,
         (NOT isnan(f.e.Open) OR NOT isnan(f.e.High) OR NOT isnan(f.e.Low) OR NOT isnan(f.e."Close")
          OR NOT isnan(f.e.Volume)) AS has_value
  FROM (SELECT fetch_id, unnest(quotes) AS e FROM provider_frames) f
  LEFT JOIN fetch_requests r ON r.fetch_id = f.fetch_id
), per AS (
  SELECT fetch_id, count(DISTINCT symbol) AS returned, count(*) AS bars,
         count(*) FILTER (WHERE coalesce(has_value, false)) AS non_empty_bars
  FROM b GROUP BY fetch_id
)
SELECT r.fetch_id,
       (SELECT count(DISTINCT t) FROM unnest(string_split(r.tickers, ' ')) AS u(t) WHERE t <> '') AS requested,
       coalesce(p.returned, 0) AS returned, coalesce(p.bars, 0) AS bars, coalesce(p.non_empty_bars, 0) AS non_empty_bars
FROM fetch_requests r LEFT JOIN per p ON p.fetch_id = r.fetch_id
