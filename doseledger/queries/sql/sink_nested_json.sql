-- uses: densify_years
SELECT * FROM densify_years
