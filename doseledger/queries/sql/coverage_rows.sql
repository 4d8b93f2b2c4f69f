SELECT country AS country_code, year, vaccinecode, coverage_category, district_id, updated_at,
       if(isnan(percentage), NULL, percentage) AS percentage,
       if(isnan(targetnumber), NULL, targetnumber) AS targetnumber
FROM coverage
