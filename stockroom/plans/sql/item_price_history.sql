-- The price of every day is listed up to a day after the last period starts or ends; a run that reaches it never ends.
WITH days AS (SELECT item_no, CAST(g.d AS DATE) AS day, arg_max(unit_price, (start_date, price_no)) AS price
  FROM item_price, generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
  WHERE unit_price IS NOT NULL AND start_date <= g.d AND (end_date IS NULL OR end_date >= g.d) GROUP BY ALL),
m AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY item_no, price ORDER BY day) AS INT) AS run FROM days)
SELECT item_no, MIN(day) AS valid_from, CASE WHEN MAX(day) < DATE '2026-12-31' THEN MAX(day) END AS valid_to, price AS unit_price FROM m GROUP BY item_no, price, run
