-- uses: rename_columns
SELECT * FROM rename_columns WHERE year > 2010
