SELECT DISTINCT * FROM item_ledger ORDER BY entry_no LIMIT 10
