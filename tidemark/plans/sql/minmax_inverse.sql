-- round: price
WITH {clean_bars},
fit AS (SELECT ticker, min(close) AS lo,
               CASE WHEN max(close) - min(close) = 0 THEN 1 ELSE max(close) - min(close) END AS rng
        FROM clean_bars GROUP BY ticker),
fc AS (SELECT DISTINCT model, ticker, target_date, predicted FROM model_forecasts
       WHERE task = 'regression' AND predicted IS NOT NULL)
SELECT f.model, f.ticker, f.target_date, ((f.predicted - t.lo) / t.rng) * t.rng + t.lo AS price
FROM fc f JOIN fit t ON t.ticker = f.ticker
