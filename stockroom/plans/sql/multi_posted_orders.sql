WITH p AS (SELECT posted_no, order_no AS k, posting_date FROM posted_invoice
           UNION ALL SELECT posted_no, return_order_no, posting_date FROM posted_credit_memo)
SELECT k AS document_no, COUNT(DISTINCT posted_no) AS postings, MIN(posting_date) AS first_posted, MAX(posting_date) AS last_posted
FROM p WHERE k IN (SELECT document_no FROM order_header) GROUP BY k HAVING COUNT(DISTINCT posted_no) >= 2
