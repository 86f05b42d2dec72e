-- The population cells with a number for each row, repeats included.
SELECT row_number() OVER () AS row_id, * FROM pop_cells
