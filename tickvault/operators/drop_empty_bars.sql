-- Provider bars with at least one of the five values present.
WITH q AS (
  SELECT f.fetch_id, f.bar_ts, unnest(f.quotes) AS e FROM provider_frames f
), b AS (
  SELECT q.fetch_id, coalesce(q.e.symbol, split_part(r.tickers, ' ', 1)) AS symbol, q.bar_ts,
         CASE WHEN isnan(q.e.Open) THEN NULL ELSE q.e.Open END AS open,
         CASE WHEN isnan(q.e.High) THEN NULL ELSE q.e.High END AS high,
         CASE WHEN isnan(q.e.Low) THEN NULL ELSE q.e.Low END AS low,
         CASE WHEN isnan(q.e."Close") THEN NULL ELSE q.e."Close" END AS close,
         CASE WHEN isnan(q.e.Volume) THEN NULL ELSE TRY_CAST(q.e.Volume AS BIGINT) END AS volume
  FROM q LEFT JOIN fetch_requests r ON r.fetch_id = q.fetch_id
)
SELECT * FROM b
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume IS NOT NULL
