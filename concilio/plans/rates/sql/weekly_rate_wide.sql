SELECT week_date,
       max(rate) FILTER (currency = 'ARS') AS ars,
       max(rate) FILTER (currency = 'BRL') AS brl,
       max(rate) FILTER (currency = 'CLP') AS clp,
       max(rate) FILTER (currency = 'COP') AS cop,
       max(rate) FILTER (currency = 'MXN') AS mxn,
       max(rate) FILTER (currency = 'PEN') AS pen
FROM weekly_rate_history
GROUP BY week_date
