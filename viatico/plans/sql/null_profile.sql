-- NULL count per column of both typed sheets, before the key check.
-- DuckDB, over the raw landing tables registered as views under their own names.
WITH typed_envejecimiento AS (
  SELECT CASE WHEN regexp_full_match(CASE WHEN id_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE id_pais END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(id_pais) AS BIGINT) END AS id_pais,
         CASE WHEN nombre_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE nombre_pais END AS nombre_pais,
         CASE WHEN capital IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE capital END AS capital,
         CASE WHEN continente IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE continente END AS continente,
         CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE region END AS region,
         CASE WHEN regexp_full_match(CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(poblacion) AS DOUBLE) END AS poblacion,
         CASE WHEN regexp_full_match(CASE WHEN tasa_de_envejecimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE tasa_de_envejecimiento END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(tasa_de_envejecimiento) AS DOUBLE) END AS tasa_de_envejecimiento
  FROM aging_rows
),
typed_poblacion_costos AS (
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
SELECT 'envejecimiento' AS "table", 'id_pais' AS "column", count(*) FILTER (WHERE id_pais IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'nombre_pais' AS "column", count(*) FILTER (WHERE nombre_pais IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'capital' AS "column", count(*) FILTER (WHERE capital IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'continente' AS "column", count(*) FILTER (WHERE continente IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'region' AS "column", count(*) FILTER (WHERE region IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'poblacion' AS "column", count(*) FILTER (WHERE poblacion IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'envejecimiento' AS "table", 'tasa_de_envejecimiento' AS "column", count(*) FILTER (WHERE tasa_de_envejecimiento IS NULL) AS nulls FROM typed_envejecimiento
UNION ALL
SELECT 'poblacion_costos' AS "table", '_id' AS "column", count(*) FILTER (WHERE _id IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'continente' AS "column", count(*) FILTER (WHERE continente IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'pais' AS "column", count(*) FILTER (WHERE pais IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'poblacion' AS "column", count(*) FILTER (WHERE poblacion IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_bajo_hospedaje' AS "column", count(*) FILTER (WHERE costo_bajo_hospedaje IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_promedio_comida' AS "column", count(*) FILTER (WHERE costo_promedio_comida IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_bajo_transporte' AS "column", count(*) FILTER (WHERE costo_bajo_transporte IS NULL) AS nulls FROM typed_poblacion_costos
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_promedio_entretenimiento' AS "column", count(*) FILTER (WHERE costo_promedio_entretenimiento IS NULL) AS nulls FROM typed_poblacion_costos
