SELECT nameworken AS country, s.year, s.country AS country_code, type,
       if(isnan(bop), NULL, bop) AS bop
FROM spending s LEFT JOIN bop b ON b.name = nameworken AND b.year = s.year
