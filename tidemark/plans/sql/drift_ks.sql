-- round: ks_stat
WITH {clean_bars}, {valid_ticks}, {tick_fields}, {close_samples}
SELECT ticker, CAST(max(n) AS BIGINT) AS n_ref, CAST(max(m) AS BIGINT) AS n_cur,
       max(abs(fr - fc)) AS ks_stat,
       max(abs(fr - fc)) > 1.358 * sqrt((max(n) + max(m)) / (max(n) * max(m))) AS drift
FROM cdf GROUP BY ticker
