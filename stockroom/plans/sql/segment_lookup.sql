SELECT segment, CAST(trim(code) AS INT) AS rfm_score FROM (SELECT segment, unnest(string_split(rfm_score, ',')) AS code FROM rfm_segment)
