-- uses: coverage_rows
-- Here and elsewhere, printf is DuckDB's way to round a double half to even.
SELECT *, printf('%.0f', ((100 - percentage) / 100) * targetnumber)::DOUBLE AS zerodose
FROM coverage_rows
WHERE vaccinecode = 'DTPCV1' AND coverage_category = 'WUENIC'
