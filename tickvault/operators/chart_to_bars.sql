-- One row per array position of every ok history response (arrays zipped by position).
WITH p AS (
  SELECT response_id, symbol, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM chart_responses
), a AS (
  SELECT response_id, symbol, http_status, j,
         json_type(j, '$.chart.result') AS rtype,
         json_array_length(j, '$.chart.result') AS nres,
         json_array_length(j, '$.chart.result[0].timestamp') AS n,
         json_type(j, '$.chart.result[0].timestamp') AS t_type,
         json_type(j, '$.chart.result[0].indicators.quote[0].open') AS o_type,
         json_type(j, '$.chart.result[0].indicators.quote[0].high') AS h_type,
         json_type(j, '$.chart.result[0].indicators.quote[0].low') AS l_type,
         json_type(j, '$.chart.result[0].indicators.quote[0].close') AS c_type,
         json_type(j, '$.chart.result[0].indicators.quote[0].volume') AS v_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].open') AS o_n,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].high') AS h_n,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].low') AS l_n,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].close') AS c_n,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].volume') AS v_n
  FROM p
), ok AS (
  SELECT response_id, symbol, n,
         CAST(json_extract(j, '$.chart.result[0].timestamp') AS DOUBLE[]) AS ts,
         CAST(json_extract(j, '$.chart.result[0].indicators.quote[0].open') AS DOUBLE[]) AS o,
         CAST(json_extract(j, '$.chart.result[0].indicators.quote[0].high') AS DOUBLE[]) AS h,
         CAST(json_extract(j, '$.chart.result[0].indicators.quote[0].low') AS DOUBLE[]) AS l,
         CAST(json_extract(j, '$.chart.result[0].indicators.quote[0].close') AS DOUBLE[]) AS c,
         CAST(json_extract(j, '$.chart.result[0].indicators.quote[0].volume') AS DOUBLE[]) AS v
  FROM a
  WHERE http_status = 200 AND rtype = 'ARRAY' AND nres > 0 AND n > 0
    AND t_type = 'ARRAY' AND o_type = 'ARRAY' AND h_type = 'ARRAY' AND l_type = 'ARRAY'
    AND c_type = 'ARRAY' AND v_type = 'ARRAY'
    AND o_n = n AND h_n = n AND l_n = n AND c_n = n AND v_n = n
), pos AS (
  SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM ok
)
SELECT response_id, i AS pos, symbol,
       to_timestamp(ts[i + 1]) AS bar_ts,
       o[i + 1] AS open, h[i + 1] AS high, l[i + 1] AS low, c[i + 1] AS close,
       CAST(trunc(v[i + 1]) AS BIGINT) AS volume
FROM pos
