SELECT l_shipdate::DATE AS ship_date, l_suppkey AS supplier_key, count(*) AS total_orders,
       count(*) FILTER (l_returnflag = 'R') AS return_count
FROM lineitem
GROUP BY ALL
