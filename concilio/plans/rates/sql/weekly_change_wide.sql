SELECT week_date,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'ARS') AS ars,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'BRL') AS brl,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'CLP') AS clp,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'COP') AS cop,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'MXN') AS mxn,
       max(round_even(wow_change * 100, 3)) FILTER (currency = 'PEN') AS pen
FROM weekly_rate_history
GROUP BY week_date
