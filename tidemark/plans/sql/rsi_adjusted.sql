-- round: rsi
WITH {clean_bars},
g AS (SELECT ticker, date, t, coalesce(greatest(close - pc, 0), 0) AS gain,
             coalesce(greatest(pc - close, 0), 0) AS loss FROM ib),
l AS (SELECT ticker, date, t, list(gain) OVER w AS gs, list(loss) OVER w AS ls FROM g
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT ticker, date, t,
        list_reduce(gs, lambda a, x: a * (13.0 / 14) + x) AS gg,
        list_reduce(ls, lambda a, x: a * (13.0 / 14) + x) AS ll FROM l)
SELECT ticker, date, CASE WHEN t >= 14 AND ll > 0 THEN 100 - 100 / (1 + gg / ll) END AS rsi FROM s
