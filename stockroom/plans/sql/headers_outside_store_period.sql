WITH s AS (SELECT * FROM store_location WHERE company = 'RETAILCO')
SELECT h.document_no, h.store_no, h.location_code, h.posting_date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.store_no = h.store_no) THEN 'unknown_store'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.store_no = h.store_no AND s.location_code = h.location_code) THEN 'wrong_location'
       ELSE 'outside_period' END AS reason
FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.store_no = h.store_no AND s.location_code = h.location_code
                  AND s.start_date <= h.posting_date AND (s.end_date IS NULL OR h.posting_date <= s.end_date))
