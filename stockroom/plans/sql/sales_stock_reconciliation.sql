WITH d AS (SELECT location_code, item_no, year(posting_date) AS year, month(posting_date) AS month, SUM(CASE WHEN document_no ILIKE 'SR%' THEN -quantity ELSE quantity END) AS q
           FROM order_line JOIN order_header USING (document_no) WHERE posting_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' GROUP BY ALL),
l AS (SELECT location_code, item_no, year(posting_date) AS year, month(posting_date) AS month, -SUM(quantity) AS q
      FROM (SELECT DISTINCT * FROM item_ledger) WHERE entry_type = 1 AND posting_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' GROUP BY ALL),
b AS (SELECT COALESCE(d.location_code, l.location_code) AS location_code, COALESCE(d.item_no, l.item_no) AS item_no, COALESCE(d.year, l.year) AS year, COALESCE(d.month, l.month) AS month,
        COALESCE(d.q, 0) AS document_units, COALESCE(l.q, 0) AS ledger_units
      FROM d FULL JOIN l ON d.location_code IS NOT DISTINCT FROM l.location_code AND d.item_no = l.item_no AND d.year = l.year AND d.month = l.month)
SELECT *, document_units - ledger_units AS difference FROM b WHERE document_units <> ledger_units
