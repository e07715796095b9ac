SELECT (rank() OVER (ORDER BY total_sales_amount DESC NULLS FIRST))::INTEGER AS revenue_rank, *
FROM category_totals
ORDER BY revenue_rank
