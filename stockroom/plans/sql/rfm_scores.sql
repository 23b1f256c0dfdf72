WITH r AS (SELECT customer_id, CAST(floor(date_diff('microsecond', MAX(order_date), TIMESTAMP '2017-12-31 00:00:00') / 86400000000.0) AS INT) AS recency,
       COUNT(*) AS frequency, SUM(sales) AS monetary
FROM (SELECT * FROM (SELECT order_id, order_date, customer_id, SUM(COALESCE(CASE WHEN isnan(sales) THEN 0 ELSE sales END, 0)) AS sales
  FROM web_order_line WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL) t WHERE NOT EXISTS (SELECT 1 FROM web_return r WHERE r.order_id = t.order_id)) v  GROUP BY customer_id),
long AS (SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM r UNION ALL
         SELECT 'frequency', CAST(frequency AS DOUBLE) FROM r UNION ALL SELECT 'monetary', monetary FROM r),
e AS (SELECT metric, quantile_cont(v, [0.2, 0.4, 0.6, 0.8]) AS es FROM long GROUP BY metric),
b AS (SELECT r.*,
  1 + (SELECT len(list_filter(es, lambda x: x < r.recency)) FROM e WHERE metric = 'recency') AS rb,
  1 + (SELECT len(list_filter(es, lambda x: x < r.frequency)) FROM e WHERE metric = 'frequency') AS fb,
  1 + (SELECT len(list_filter(es, lambda x: x < r.monetary)) FROM e WHERE metric = 'monetary') AS mb FROM r)
SELECT customer_id, recency, frequency, monetary, CAST(6 - rb AS INT) AS r_score, CAST(fb AS INT) AS f_score,
       CAST(mb AS INT) AS m_score, CAST((6 - rb) * 100 + fb * 10 + mb AS INT) AS rfm_score FROM b
