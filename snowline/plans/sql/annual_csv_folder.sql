SELECT
    file_name, try_cast(regexp_extract(file_name, '(\d{4})\.csv$', 1) AS INT) AS name_year, year, type, x, y,
    if(isnan(value), NULL, value) AS value
FROM grid_annual
