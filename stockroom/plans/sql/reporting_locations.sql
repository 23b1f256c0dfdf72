SELECT DISTINCT location_code FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')
