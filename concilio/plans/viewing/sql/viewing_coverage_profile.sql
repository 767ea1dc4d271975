WITH counts AS (
    SELECT 'all' AS subset, count(*) AS n_rows, count(COLUMNS(*)) FROM viewing
    UNION ALL
    SELECT 'missing_id', count(*), count(COLUMNS(*)) FROM viewing WHERE external_id IS NULL
)
SELECT subset, column_name, n_rows, n_filled, n_filled / nullif(n_rows, 0) AS filled_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (subset, n_rows)) INTO NAME column_name VALUE n_filled)
