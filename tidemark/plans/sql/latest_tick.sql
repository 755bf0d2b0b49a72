WITH {clean_bars},
k AS (SELECT * FROM clean_bars WHERE date >= DATE '2026-01-01' - INTERVAL 90 DAY AND date < DATE '2026-01-01'),
kk AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM k) AS c WHERE n >= 46),
i AS (SELECT *, row_number() OVER w - 1 AS t, lag(close) OVER w AS pc FROM kk
      WINDOW w AS (PARTITION BY ticker ORDER BY date)),
f AS (SELECT *, coalesce(greatest(close - pc, 0), 0) AS gain, coalesce(greatest(pc - close, 0), 0) AS loss,
             close / nullif(pc, 0) - 1 AS r FROM i),
l AS (SELECT *, list(gain) OVER wc AS gs, list(loss) OVER wc AS ls, list(close) OVER wc AS xs,
             avg(close) OVER w20 AS mid, stddev_samp(close) OVER w20 AS sd,
             count(r) OVER w10 AS nr, stddev_samp(r) OVER w10 AS v10
      FROM f
      WINDOW wc AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
x AS (SELECT ticker, date, open, high, low, close, volume, t,
        list_reduce(gs, lambda a, x: a * (13.0 / 14) + x) AS gg,
        list_reduce(ls, lambda a, x: a * (13.0 / 14) + x) AS ll,
        list_reduce(xs, lambda a, x: a * (1 - 2.0 / 13) + x * (2.0 / 13))
          - list_reduce(xs, lambda a, x: a * (1 - 2.0 / 27) + x * (2.0 / 27)) AS macd,
        CASE WHEN t >= 19 AND mid <> 0 THEN 4 * sd / mid END AS bb_width,
        r AS price_change_1d, CASE WHEN nr = 10 THEN v10 END AS volatility_10d
      FROM l),
y AS (SELECT *, CASE WHEN t >= 14 AND ll > 0 THEN 100 - 100 / (1 + gg / ll) END AS rsi FROM x),
c AS (SELECT * FROM y WHERE rsi IS NOT NULL AND macd IS NOT NULL AND bb_width IS NOT NULL
        AND price_change_1d IS NOT NULL AND volatility_10d IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM c) AS q WHERE rn = 1)
SELECT ticker, date, round(open, 4) AS open, round(high, 4) AS high, round(low, 4) AS low,
       round(close, 4) AS close, volume, round(rsi, 6) AS rsi, round(macd, 6) AS macd,
       round(bb_width, 6) AS bb_width, round(price_change_1d, 6) AS price_change_1d,
       round(volatility_10d, 6) AS volatility_10d
FROM last
