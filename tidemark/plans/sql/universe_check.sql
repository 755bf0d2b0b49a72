WITH {clean_bars}
SELECT b.ticker, bool_or(u.ticker IS NOT NULL) AS known, count(*) AS n_bars,
       count(*) FILTER (WHERE u.ticker IS NOT NULL AND (b.date < u.listed_on
             OR (u.delisted_on IS NOT NULL AND b.date >= u.delisted_on))) AS n_outside
FROM clean_bars b LEFT JOIN universe u ON b.ticker = u.ticker
GROUP BY b.ticker
