SELECT posted_no, COALESCE(trim(external_document_no) <> '' AND regexp_full_match(trim(external_document_no), '^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?$'), false) AS is_numeric FROM posted_credit_memo
