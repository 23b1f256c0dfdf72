WITH r AS (SELECT customer_id, CAST(floor(date_diff('microsecond', MAX(order_date), TIMESTAMP '2017-12-31 00:00:00') / 86400000000.0) AS INT) AS recency,
       COUNT(*) AS frequency, SUM(sales) AS monetary
FROM (SELECT * FROM (SELECT order_id, order_date, customer_id, SUM(COALESCE(CASE WHEN isnan(sales) THEN 0 ELSE sales END, 0)) AS sales
  FROM web_order_line WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL) t WHERE NOT EXISTS (SELECT 1 FROM web_return r WHERE r.order_id = t.order_id)) v  GROUP BY customer_id),
long AS (SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM r UNION ALL
         SELECT 'frequency', CAST(frequency AS DOUBLE) FROM r UNION ALL SELECT 'monetary', monetary FROM r),
e AS (SELECT metric, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0] AS qs, quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS es FROM long GROUP BY metric)
SELECT metric, CAST(unnest(qs) AS DOUBLE) AS q, unnest(es) AS edge FROM e
