-- uses: spending_rows, infant_rows
SELECT *, printf('%.0f', nullif(amount / (infants + 0), 'NaN') * 1000)::DOUBLE AS thousandths
FROM spending_rows LEFT JOIN infant_rows USING (raw_code, year)
WHERE type IN ('TEV', 'TERI')
