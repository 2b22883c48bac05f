-- Typed population/cost sheet; no rows when an _id is NULL or repeated.
-- DuckDB, over the raw landing tables registered as views under their own names.
WITH typed AS (
  SELECT CASE WHEN _id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE _id END AS _id,
         CASE WHEN continente IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE continente END AS continente,
         CASE WHEN pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE pais END AS pais,
         CASE WHEN regexp_full_match(CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(poblacion) AS DOUBLE) END AS poblacion,
         CASE WHEN regexp_full_match(CASE WHEN costo_bajo_hospedaje IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_hospedaje END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_bajo_hospedaje) AS BIGINT) END AS costo_bajo_hospedaje,
         CASE WHEN regexp_full_match(CASE WHEN costo_promedio_comida IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_comida END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_promedio_comida) AS BIGINT) END AS costo_promedio_comida,
         CASE WHEN regexp_full_match(CASE WHEN costo_bajo_transporte IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_transporte END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_bajo_transporte) AS BIGINT) END AS costo_bajo_transporte,
         CASE WHEN regexp_full_match(CASE WHEN costo_promedio_entretenimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_entretenimiento END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_promedio_entretenimiento) AS BIGINT) END AS costo_promedio_entretenimiento
  FROM population_rows
)
SELECT * FROM typed
WHERE NOT EXISTS (SELECT 1 FROM typed GROUP BY _id HAVING count(*) > 1 OR _id IS NULL)
