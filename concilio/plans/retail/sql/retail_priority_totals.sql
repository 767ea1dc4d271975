SELECT priority, sum(revenue) AS revenue
FROM retail_daily_priority_revenue
GROUP BY ALL
