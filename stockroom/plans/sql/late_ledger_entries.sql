WITH d AS (SELECT *, date_diff('day', posting_date, CAST(entry_timestamp AS DATE)) AS delay FROM (SELECT DISTINCT * FROM item_ledger))
SELECT CAST(year(posting_date) AS INT) AS year, CAST(month(posting_date) AS INT) AS month, COUNT(*) AS entries,
  COUNT(*) FILTER (WHERE delay > 7) AS late,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE delay > 7), 0) AS DECIMAL(38,2)) AS late_quantity,
  CAST(MAX(delay) AS INT) AS max_delay
FROM d GROUP BY ALL
