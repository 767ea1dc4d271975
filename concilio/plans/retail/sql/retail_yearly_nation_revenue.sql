SELECT nation, year(order_date)::INT AS order_year, sum(revenue) AS revenue
FROM retail_revenue_by_nation
GROUP BY ALL
