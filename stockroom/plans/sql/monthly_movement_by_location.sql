SELECT location_code, CAST(year(posting_date) AS INT) AS year, CAST(month(posting_date) AS INT) AS month,
  CASE WHEN entry_type = 0 AND document_type = 5 THEN 'purchase'
       WHEN entry_type = 1 AND document_type = 1 THEN 'shipment'
       WHEN entry_type = 1 AND document_type = 0 THEN 'till_sale'
       WHEN entry_type = 1 AND document_type = 3 THEN 'sales_return'
       WHEN entry_type = 1 AND document_type = 7 THEN 'other_sale'
       WHEN entry_type = 4 AND document_type = 9 THEN 'transfer'
       WHEN entry_type = 9 AND document_type = 14 THEN 'assembly'
       WHEN entry_type = 2 AND document_type = 0 THEN 'positive_adjustment'
       WHEN entry_type = 3 AND document_type = 0 THEN 'negative_adjustment'
       ELSE 'other' END AS movement,
  CAST(SUM(quantity) AS DECIMAL(38,2)) AS quantity, COUNT(DISTINCT entry_no) AS entries
FROM (SELECT DISTINCT * FROM item_ledger) GROUP BY ALL
