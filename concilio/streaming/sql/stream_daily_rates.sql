SELECT pair, ts_utc::DATE AS rate_date, last(rate ORDER BY ts_utc, call_id) AS rate, max(ts_utc) AS ts_utc,
       count(*) AS n_quotes
FROM live_rate_quotes
WHERE rate IS NOT NULL AND ts_utc IS NOT NULL
GROUP BY 1, 2
