WITH {forecasts}, {champions}
SELECT ticker, model_name, mape_pct, TIMESTAMP '2026-01-01 00:00:00' AS promoted_at FROM champions
