SELECT name AS country, year, printf('%.0f', if(isnan(bop), NULL, bop) * 1000)::DOUBLE / 1000 AS bop
FROM bop
