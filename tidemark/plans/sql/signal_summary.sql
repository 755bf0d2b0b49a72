WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY created_at DESC, date DESC) AS rn
    FROM prediction_store) AS r WHERE rn = 1
),
s AS (SELECT *, coalesce(sentiment_score, 0) AS sv FROM latest)
SELECT ticker, date,
       CASE WHEN actual_close IS NULL OR actual_close = 0 THEN '—'
            ELSE '$' || CAST(round(actual_close, 2) AS DECIMAL(14,2)) END AS close_text,
       CASE WHEN predicted_close IS NULL OR predicted_close = 0 THEN '—'
            ELSE '$' || CAST(round(predicted_close, 2) AS DECIMAL(14,2)) END AS predicted_text,
       CASE WHEN sv < 0 THEN '-' ELSE '+' END
         || CAST(abs(CAST(round(sv, 4) AS DECIMAL(12,4))) AS VARCHAR) AS sentiment_text,
       CASE WHEN sv > 0.1 THEN 'BULLISH' WHEN sv < -0.1 THEN 'BEARISH' ELSE 'NEUTRAL' END AS signal
FROM s
