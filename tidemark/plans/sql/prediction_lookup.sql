WITH req AS (
  SELECT request_id, date,
         upper(regexp_replace(ticker, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS t
  FROM lookup_requests
),
ps AS (SELECT DISTINCT * FROM prediction_store)
SELECT r.request_id, r.t AS ticker,
       CASE WHEN r.t IS NULL OR r.t = '' OR u.ticker IS NULL THEN 'invalid'
            WHEN p.ticker IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN u.ticker IS NOT NULL THEN p.predicted_close END AS predicted_close,
       CASE WHEN u.ticker IS NOT NULL THEN p.actual_close END AS actual_close,
       CASE WHEN u.ticker IS NOT NULL THEN p.sentiment_score END AS sentiment_score,
       CASE WHEN u.ticker IS NOT NULL THEN p.model_used END AS model_used
FROM req r
LEFT JOIN (SELECT DISTINCT ticker FROM universe) u ON u.ticker = r.t
LEFT JOIN ps p ON p.ticker = r.t AND p.date = r.date
