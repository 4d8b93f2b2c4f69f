-- uses: filter_membership, finance_rows
SELECT s.*, indcode, value
FROM filter_membership s LEFT JOIN finance_rows f ON raw_code = country_code AND f.year = s.year
