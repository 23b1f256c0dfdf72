WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),(2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01')) t(year,month,start,next))
SELECT item_no, m.year, m.month, unit_price AS value FROM item_card, months m WHERE unit_price IS NOT NULL
