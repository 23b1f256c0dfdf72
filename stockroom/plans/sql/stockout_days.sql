-- Every day of every pair is listed with its stock; runs are days in a row without stock.
WITH l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L') AND posting_date <= DATE '2024-06-30'),
p AS (SELECT item_no, location_code, MIN(posting_date) AS first FROM l GROUP BY ALL),
m AS (SELECT item_no, location_code, posting_date AS day, SUM(quantity) AS net FROM l GROUP BY ALL),
c AS (SELECT p.item_no, p.location_code, CAST(g.d AS DATE) AS day FROM p, generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) g(d) WHERE g.d >= p.first),
s AS (SELECT c.*, SUM(COALESCE(net, 0)) OVER (PARTITION BY c.item_no, c.location_code ORDER BY c.day) <= 0 AS gone FROM c LEFT JOIN m USING (item_no, location_code, day)),
h AS (SELECT *, COUNT(*) FILTER (NOT gone) OVER (PARTITION BY item_no, location_code ORDER BY day) AS run FROM s WHERE day >= DATE '2024-01-01'),
n AS (SELECT item_no, location_code, run, COUNT(*) FILTER (gone) AS len FROM h GROUP BY ALL)
SELECT item_no, location_code, CAST(COUNT(*) AS INT) AS days, CAST(COUNT(*) FILTER (gone) AS INT) AS out_days,
  CAST((SELECT MAX(len) FROM n WHERE n.item_no = h.item_no AND n.location_code = h.location_code) AS INT) AS longest_out,
  bool_or(gone AND day = DATE '2024-06-30') AS out_at_end, 1 - COUNT(*) FILTER (gone) / COUNT(*) AS in_stock_share
FROM h GROUP BY item_no, location_code
