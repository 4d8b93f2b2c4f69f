-- uses: round_columns
SELECT *, printf('%.2f', bop)::DOUBLE AS published FROM round_columns
