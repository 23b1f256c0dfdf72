WITH r AS (SELECT item_no, MIN(posting_date) AS ledger_date FROM item_ledger WHERE entry_type = 0 AND document_type = 5 GROUP BY item_no)
SELECT i.item_no, i.first_receipt_date AS card_date, r.ledger_date,
  CASE WHEN i.first_receipt_date IS NULL AND r.ledger_date IS NULL THEN 'both_missing'
       WHEN i.first_receipt_date IS NULL THEN 'card_missing'
       WHEN r.ledger_date IS NULL THEN 'ledger_missing'
       WHEN i.first_receipt_date = r.ledger_date THEN 'match' ELSE 'differ' END AS status
FROM item_card i LEFT JOIN r USING (item_no)
