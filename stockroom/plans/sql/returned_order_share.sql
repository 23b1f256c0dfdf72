WITH t AS (SELECT order_id, order_date, customer_id, SUM(COALESCE(CASE WHEN isnan(sales) THEN 0 ELSE sales END, 0)) AS sales
  FROM web_order_line WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
y AS (SELECT DISTINCT order_id FROM web_return WHERE lower(trim(returned)) = 'yes'),
f AS (SELECT t.*, y.order_id IS NOT NULL AS ret FROM t LEFT JOIN y USING (order_id))
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, COUNT(*) AS orders,
  COUNT(*) FILTER (WHERE ret) AS returned_orders, COUNT(*) FILTER (WHERE ret) / COUNT(*) AS order_share,
  CASE WHEN SUM(sales) <> 0 THEN SUM(CASE WHEN ret THEN sales ELSE 0 END) / SUM(sales) END AS sales_share
FROM f GROUP BY ALL
