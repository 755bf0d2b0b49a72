WITH {clean_bars},
ps AS (SELECT DISTINCT * FROM prediction_store)
SELECT p.ticker, p.date, p.predicted_close,
       CASE WHEN p.actual_close IS NULL AND p.date < DATE '2026-01-01' AND b.close IS NOT NULL
            THEN CAST(round(b.close, 4) AS DECIMAL(12,4)) ELSE p.actual_close END AS actual_close,
       p.model_used
FROM ps p LEFT JOIN clean_bars b ON b.ticker = p.ticker AND b.date = p.date
