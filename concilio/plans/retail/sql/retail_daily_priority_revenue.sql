SELECT o_orderdate::DATE AS order_date, o_orderpriority AS priority, sum(o_totalprice) AS revenue
FROM orders
WHERE o_orderdate::DATE > DATE '1996-01-01' AND o_orderdate::DATE < DATE '1996-01-31'
GROUP BY ALL
