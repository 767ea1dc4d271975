SELECT range::DATE AS week_date
FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
WHERE isodow(range) = 1
