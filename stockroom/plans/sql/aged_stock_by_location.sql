WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01'),(2024,2,DATE '2024-02-01'),(2024,3,DATE '2024-03-01'),(2024,4,DATE '2024-04-01')) t(year,month,start)),
aged AS (SELECT i.item_no, m.year, m.month, CASE WHEN item_no NOT LIKE '10%' THEN '6. Nhóm tồn cũ lâu năm'
    WHEN date_diff('day', first_receipt_date, m.start) > 540 THEN '5. Nhóm hàng trên 18 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 360 THEN '4. Nhóm hàng 12-18 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 180 THEN '3. Nhóm hàng 6-12 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 90 THEN '2. Nhóm hàng 3-6 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 0 THEN '1. Nhóm hàng 0-3 tháng tuổi' END AS item_age
  FROM item_card i, months m WHERE category_code LIKE '10%' AND first_receipt_date IS NOT NULL),
l AS (SELECT DISTINCT entry_no, item_no, location_code, posting_date, quantity FROM item_ledger
      WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11'))
        AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')),
o AS (SELECT l.item_no, l.location_code, m.year, m.month, CAST(SUM(l.quantity) AS DECIMAL(38,2)) AS v
      FROM l JOIN months m ON l.posting_date < m.start GROUP BY ALL)
SELECT o.location_code, o.year, o.month, a.item_age,
       COUNT(*) FILTER (WHERE o.v <> 0) AS items_in_stock, CAST(SUM(o.v) AS DECIMAL(38,2)) AS opening_qty
FROM o JOIN aged a ON a.item_no = o.item_no AND a.year = o.year AND a.month = o.month
WHERE a.item_age IS NOT NULL
GROUP BY ALL
