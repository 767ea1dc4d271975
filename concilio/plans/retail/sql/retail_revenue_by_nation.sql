SELECT o_orderdate::DATE AS order_date, n_name AS nation,
       sum(l_extendedprice * (1 - l_discount) * (length(n_name) + year(o_orderdate) - 1993) / 100) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE n_name IN (SELECT 'NATION_' || range FROM range(6, 14))
GROUP BY ALL
