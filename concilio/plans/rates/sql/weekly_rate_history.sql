WITH chosen AS (
    SELECT week_date, last(call_id ORDER BY called_at, call_id) AS call_id
    FROM rate_mondays
    JOIN rate_payloads ON service = 'rates_historical' AND request = week_date::VARCHAR AND succeeded
    GROUP BY week_date
)
SELECT week_date, pair, currency, rate, ts_utc,
       timezone('America/Argentina/Buenos_Aires', timezone('UTC', ts_utc)) AS ts_local,
       rate / nullif(lag(rate) OVER weeks, 0) - 1 AS wow_change,
       rate - lag(rate) OVER weeks AS delta
FROM chosen
JOIN rate_entries USING (call_id)
WHERE rate IS NOT NULL AND currency IN ('ARS', 'BRL', 'MXN', 'COP', 'PEN', 'CLP')
WINDOW weeks AS (PARTITION BY pair ORDER BY week_date)
