WITH t AS (SELECT order_id, order_date, customer_id FROM web_order_line
           WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
             AND order_id NOT IN (SELECT order_id FROM web_return WHERE order_id IS NOT NULL)),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM t),
f AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY customer_id),
c AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INT) AS months_since, COUNT(*) AS customers
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT CAST(year(c.cohort) AS INT) AS cohort_year, CAST(month(c.cohort) AS INT) AS cohort_month, c.months_since,
       c.customers, s.customers AS cohort_size, c.customers / s.customers AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s.months_since = 0
