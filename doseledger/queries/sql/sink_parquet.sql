SELECT name AS country, year, if(isnan(bop), NULL, bop) AS bop FROM bop
