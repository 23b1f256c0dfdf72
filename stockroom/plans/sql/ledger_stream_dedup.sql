SELECT DISTINCT * FROM item_ledger
