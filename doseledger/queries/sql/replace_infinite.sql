-- uses: divide_columns
SELECT country_code, year, if(isinf(odds), NULL, odds) AS odds_or_null,
       if(isinf(odds), 0, odds) AS odds_or_zero
FROM divide_columns
