WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),(2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01')) t(year,month,start,next)),
measures AS (SELECT * FROM (VALUES ('Tồn đầu tháng'),('Tổng xuất bán'),('Tổng nhập khác'),('Retail Price'),('Giá trị tồn by Retail Price')) t(measure_name)),
aged AS (SELECT i.*, m.year, m.month, CASE WHEN item_no NOT LIKE '10%' THEN '6. Nhóm tồn cũ lâu năm'
  WHEN date_diff('day', first_receipt_date, m.start) > 540 THEN '5. Nhóm hàng trên 18 tháng tuổi'
  WHEN date_diff('day', first_receipt_date, m.start) > 360 THEN '4. Nhóm hàng 12-18 tháng tuổi'
  WHEN date_diff('day', first_receipt_date, m.start) > 180 THEN '3. Nhóm hàng 6-12 tháng tuổi'
  WHEN date_diff('day', first_receipt_date, m.start) > 90 THEN '2. Nhóm hàng 3-6 tháng tuổi'
  WHEN date_diff('day', first_receipt_date, m.start) > 0 THEN '1. Nhóm hàng 0-3 tháng tuổi' END AS item_age
         FROM item_card i, months m WHERE category_code LIKE '10%' AND first_receipt_date IS NOT NULL)
SELECT item_age, first_receipt_date, item_no, season, category_code, product_group_code, measure_name, month, year
FROM aged, measures WHERE item_age IS NOT NULL
