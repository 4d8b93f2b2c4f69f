SELECT country AS country_code, year, indcode, if(isnan(value), NULL, value) AS value FROM finance
