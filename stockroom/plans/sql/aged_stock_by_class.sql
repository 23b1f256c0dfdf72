WITH b AS (
  WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),(2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01')) t(year,month,start,next)),
  measures AS (SELECT * FROM (VALUES (1,'Tồn đầu tháng'),(2,'Tổng xuất bán'),(3,'Tổng nhập khác'),(4,'Retail Price'),(5,'Giá trị tồn by Retail Price')) t(measure_id, measure_name)),
  aged AS (SELECT i.*, m.year, m.month, m.start, m.next, CASE WHEN item_no NOT LIKE '10%' THEN '6. Nhóm tồn cũ lâu năm'
    WHEN date_diff('day', first_receipt_date, m.start) > 540 THEN '5. Nhóm hàng trên 18 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 360 THEN '4. Nhóm hàng 12-18 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 180 THEN '3. Nhóm hàng 6-12 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 90 THEN '2. Nhóm hàng 3-6 tháng tuổi'
    WHEN date_diff('day', first_receipt_date, m.start) > 0 THEN '1. Nhóm hàng 0-3 tháng tuổi' END AS item_age
           FROM item_card i, months m WHERE category_code LIKE '10%' AND first_receipt_date IS NOT NULL),
  l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')),
  o AS (SELECT l.item_no, m.year, m.month, SUM(l.quantity) AS v FROM l JOIN months m ON l.posting_date < m.start GROUP BY ALL),
  s AS (SELECT l.item_no, m.year, m.month, SUM(l.quantity) AS v FROM l JOIN months m ON l.posting_date >= m.start AND l.posting_date < m.next
        WHERE entry_type = 1 AND document_type IN (1, 0) GROUP BY ALL),
  x AS (SELECT l.item_no, m.year, m.month, SUM(l.quantity) AS v FROM l JOIN months m ON l.posting_date >= m.start AND l.posting_date < m.next
        WHERE (document_type = 3 AND entry_type = 1) OR (document_type = 14 AND entry_type = 9) OR entry_type = 2 GROUP BY ALL),
  p AS (SELECT item_no, MAX(unit_price) AS p FROM sku_card GROUP BY item_no),
  wide AS (
    SELECT a.*, CASE WHEN contains(lower(nfc_normalize(a.description)), 'nữ') THEN 'Nữ' ELSE 'Nam' END AS gender,
           o.v AS ov, s.v AS sv, x.v AS xv, p.p AS pp
    FROM aged a
    LEFT JOIN o ON o.item_no = a.item_no AND o.year = a.year AND o.month = a.month
    LEFT JOIN s ON s.item_no = a.item_no AND s.year = a.year AND s.month = a.month
    LEFT JOIN x ON x.item_no = a.item_no AND x.year = a.year AND x.month = a.month
    LEFT JOIN p ON p.item_no = a.item_no
    WHERE a.item_age IS NOT NULL)
  SELECT item_age, first_receipt_date, item_no, season, category_code, product_group_code, measure_name, month, year,
    CAST(CASE measure_id WHEN 1 THEN ov WHEN 2 THEN sv WHEN 3 THEN xv WHEN 4 THEN unit_price WHEN 5 THEN ov * pp END AS DECIMAL(38,4)) AS value,
    gender
  FROM wide, measures
)
SELECT year, month, item_age, category_code, COUNT(DISTINCT item_no) AS items,
  CAST(SUM(value) FILTER (WHERE measure_name = 'Tồn đầu tháng') AS DECIMAL(38,2)) AS opening_qty,
  CAST(SUM(value) FILTER (WHERE measure_name = 'Giá trị tồn by Retail Price') AS DECIMAL(38,4)) AS stock_value
FROM b GROUP BY year, month, item_age, category_code
