WITH totals AS (
    SELECT c_custkey AS customer_id, c_mktsegment AS segment, sum(o_totalprice::DECIMAL(18, 2)) AS total
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    WHERE c_nationkey IN (SELECT r_regionkey FROM region)
    GROUP BY ALL
    HAVING total > 0
    ORDER BY customer_id
    LIMIT 400
), banded AS (
    SELECT *,
           CASE WHEN total BETWEEN 0 AND 1500000 THEN '88BFE0'
                WHEN total BETWEEN 1500001 AND 3000000 THEN 'FCED9F'
                WHEN total BETWEEN 3000001 AND 5000000 THEN 'ED9A93'
                ELSE 'CACFD3' END AS colour,
           (CASE WHEN total % 2 = 0.5 THEN floor(total) ELSE round(total) END)::BIGINT AS dollars
    FROM totals
)
SELECT customer_id, segment, total::DOUBLE AS total_revenue, colour,
       format('<div style="background-color:#{}; text-align:center;"> ${:,}</div>', colour, dollars) AS revenue_cell,
       ((row_number() OVER (ORDER BY customer_id) - 1) // 25 + 1)::INT AS page_no
FROM banded
