SELECT country_fk AS raw_code, year, if(isnan(value), NULL, value) AS infants
FROM populations
WHERE pop_source_fk = 'UNPD2022' AND gender_fk = 'BOTH' AND pop_type_fk = 'SURVIVING_INFANT'
  AND year > 2010
