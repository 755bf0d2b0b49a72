WITH {clean_bars}
SELECT ticker, date, close FROM clean_bars WHERE ticker = '^QXM'
