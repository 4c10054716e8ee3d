-- Per symbol, every bar of its latest answer (greatest requested_at, then fetch_id).
WITH b AS (
  SELECT q.fetch_id, coalesce(q.e.symbol, split_part(r.tickers, ' ', 1)) AS symbol, q.bar_ts,
         CASE WHEN isnan(q.e.Open) THEN NULL ELSE q.e.Open END AS open,
         CASE WHEN isnan(q.e.High) THEN NULL ELSE q.e.High END AS high,
         CASE WHEN isnan(q.e.Low) THEN NULL ELSE q.e.Low END AS low,
         CASE WHEN isnan(q.e."Close") THEN NULL ELSE q.e."Close" END AS close,
         CASE WHEN isnan(q.e.Volume) THEN NULL ELSE TRY_CAST(q.e.Volume AS BIGINT) END AS volume,
         r.requested_at
  FROM (SELECT fetch_id, bar_ts, unnest(quotes) AS e FROM provider_frames) q
  LEFT JOIN fetch_requests r ON r.fetch_id = q.fetch_id
), latest AS (
  SELECT symbol, fetch_id,
         row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) AS k
  FROM (SELECT DISTINCT symbol, fetch_id, requested_at FROM b)
)
SELECT b.fetch_id, b.symbol, b.bar_ts, b.open, b.high, b.low, b.close, b.volume
FROM b JOIN latest l ON l.symbol = b.symbol AND l.fetch_id = b.fetch_id AND l.k = 1
