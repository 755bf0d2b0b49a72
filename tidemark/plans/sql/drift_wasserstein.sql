-- round: wasserstein, score
WITH {clean_bars}, {valid_ticks}, {tick_fields}, {close_samples},
w AS (SELECT ticker, sum(abs(fr - fc) * coalesce(gap, 0)) AS wasserstein FROM cdf GROUP BY ticker),
s AS (SELECT ticker, stddev_pop(value) AS sd FROM ref_closes GROUP BY ticker)
SELECT w.ticker, w.wasserstein, w.wasserstein / greatest(coalesce(s.sd, 0), 0.001) AS score,
       w.wasserstein / greatest(coalesce(s.sd, 0), 0.001) >= 0.1 AS drift
FROM w JOIN s ON s.ticker = w.ticker
