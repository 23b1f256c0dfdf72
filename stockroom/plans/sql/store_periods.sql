SELECT location_code, start_date, end_date, store_no FROM store_location
WHERE company = 'RETAILCO' AND store_no IN ('S001', 'S012', 'S900', 'S950')
