SELECT (SELECT count(DISTINCT s_suppkey) FROM supplier) AS num_suppliers,
       (SELECT count(DISTINCT l_suppkey) FROM lineitem) AS unique_suppliers,
       (SELECT count(DISTINCT o_custkey) FROM orders) AS unique_customers
