SELECT *, CAST(year(order_date) AS INT) AS order_year FROM web_order_line
WHERE customer_id IS NOT NULL AND trim(customer_id) <> '' AND sales IS NOT NULL AND NOT isnan(sales) AND quantity > 0
