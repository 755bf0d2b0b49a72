-- round: rsi
WITH {clean_bars},
g AS (SELECT ticker, date, t, greatest(close - pc, 0) AS gain, greatest(pc - close, 0) AS loss FROM ib),
l AS (SELECT ticker, date, t,
        list(gain) OVER w AS gs, list(loss) OVER w AS ls FROM g
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT ticker, date, t,
        CASE WHEN t >= 1 THEN list_reduce(list_slice(gs, 2, length(gs)), lambda a, x: a * (13.0 / 14) + x / 14.0) END AS gg,
        CASE WHEN t >= 1 THEN list_reduce(list_slice(ls, 2, length(ls)), lambda a, x: a * (13.0 / 14) + x / 14.0) END AS ll
      FROM l)
SELECT ticker, date, CASE WHEN ll > 0 THEN 100 - 100 / (1 + gg / ll) END AS rsi FROM s
