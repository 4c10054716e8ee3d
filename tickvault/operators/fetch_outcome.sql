-- Each history response as ok / empty / error with its bar count.
WITH p AS (
  SELECT response_id, symbol, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM chart_responses
), a AS (
  SELECT response_id, symbol, http_status,
         json_type(j, '$.chart.result') AS rtype,
         json_array_length(j, '$.chart.result') AS nres,
         json_type(j, '$.chart.result[0].timestamp') AS t_type,
         json_array_length(j, '$.chart.result[0].timestamp') AS n,
         json_type(j, '$.chart.result[0].indicators.quote[0].open') AS o_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].open') AS o_n,
         json_type(j, '$.chart.result[0].indicators.quote[0].high') AS h_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].high') AS h_n,
         json_type(j, '$.chart.result[0].indicators.quote[0].low') AS l_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].low') AS l_n,
         json_type(j, '$.chart.result[0].indicators.quote[0].close') AS c_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].close') AS c_n,
         json_type(j, '$.chart.result[0].indicators.quote[0].volume') AS v_type,
         json_array_length(j, '$.chart.result[0].indicators.quote[0].volume') AS v_n
  FROM p
), s AS (
  SELECT response_id, symbol, n,
         coalesce(http_status = 200 AND rtype = 'ARRAY' AND nres > 0
                  AND t_type = 'ARRAY' AND o_type = 'ARRAY' AND h_type = 'ARRAY' AND l_type = 'ARRAY'
                  AND c_type = 'ARRAY' AND v_type = 'ARRAY'
                  AND o_n = n AND h_n = n AND l_n = n AND c_n = n AND v_n = n, false) AS usable
  FROM a
)
SELECT response_id, symbol,
       CASE WHEN usable AND n > 0 THEN 'ok' WHEN usable AND n = 0 THEN 'empty' ELSE 'error' END AS status,
       CASE WHEN usable AND n > 0 THEN n ELSE 0 END AS n_bars
FROM s
