-- Arrivals are laid end to end from the newest day back; the part of each day within the balance is still there.
WITH l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L') AND posting_date < DATE '2024-07-01'),
b AS (SELECT item_no, location_code, SUM(quantity) AS balance FROM l GROUP BY ALL),
d AS (SELECT item_no, location_code, posting_date, SUM(quantity) AS q FROM l WHERE quantity > 0 GROUP BY ALL),
r AS (SELECT *, COALESCE(SUM(q) OVER (PARTITION BY item_no, location_code ORDER BY posting_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer FROM d),
k AS (SELECT item_no, location_code, date_diff('day', posting_date, DATE '2024-07-01') AS days, LEAST(q, balance - newer) AS kept FROM r JOIN b USING (item_no, location_code) WHERE balance > newer)
SELECT item_no, location_code, CASE WHEN days > 540 THEN '5. Nhóm hàng trên 18 tháng tuổi' WHEN days > 360 THEN '4. Nhóm hàng 12-18 tháng tuổi'
  WHEN days > 180 THEN '3. Nhóm hàng 6-12 tháng tuổi' WHEN days > 90 THEN '2. Nhóm hàng 3-6 tháng tuổi' ELSE '1. Nhóm hàng 0-3 tháng tuổi' END AS item_age,
  CAST(SUM(kept) AS DECIMAL(38,2)) AS quantity
FROM k GROUP BY ALL HAVING SUM(kept) > 0
