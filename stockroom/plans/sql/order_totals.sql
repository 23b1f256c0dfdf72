SELECT order_id, order_date, customer_id, SUM(COALESCE(CASE WHEN isnan(sales) THEN 0 ELSE sales END, 0)) AS sales
  FROM web_order_line WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
