SELECT * REPLACE (if(isnan(measure), NULL, measure) AS measure)
FROM (
    SELECT 'spending' AS source_table, country AS entity, year, [type] AS details,
           value_transformed AS measure FROM spending
    UNION ALL SELECT 'populations', country_fk, year, [pop_source_fk, gender_fk, pop_type_fk], value
              FROM populations
    UNION ALL SELECT 'bop', name, year, [], bop FROM bop
    UNION ALL SELECT 'finance', country, year, [indcode], value FROM finance
    UNION ALL SELECT 'coverage', country, year, [vaccinecode, coverage_category, district_id::TEXT],
                     percentage FROM coverage
    UNION ALL SELECT 'gni_current', country_code, year, [], current_gni_usd FROM gni_current
    UNION ALL SELECT 'gni_constant', country_code, year, [], constant_gni_2015_usd FROM gni_constant
)
