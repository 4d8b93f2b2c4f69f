SELECT country_fk AS country_code, year, pop_source_fk AS source, gender_fk AS gender,
       pop_type_fk AS cohort, if(isnan(value), NULL, value) AS persons
FROM populations
