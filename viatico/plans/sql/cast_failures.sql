-- Cells per typed column that hold a value which does not convert.
-- DuckDB, over the raw landing tables registered as views under their own names.
SELECT 'envejecimiento' AS "table", 'id_pais' AS "column", count(*) FILTER (WHERE (CASE WHEN id_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE id_pais END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN id_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE id_pais END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(id_pais) AS BIGINT) END) IS NULL) AS failures FROM aging_rows
UNION ALL
SELECT 'envejecimiento' AS "table", 'poblacion' AS "column", count(*) FILTER (WHERE (CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(poblacion) AS DOUBLE) END) IS NULL) AS failures FROM aging_rows
UNION ALL
SELECT 'envejecimiento' AS "table", 'tasa_de_envejecimiento' AS "column", count(*) FILTER (WHERE (CASE WHEN tasa_de_envejecimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE tasa_de_envejecimiento END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN tasa_de_envejecimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE tasa_de_envejecimiento END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(tasa_de_envejecimiento) AS DOUBLE) END) IS NULL) AS failures FROM aging_rows
UNION ALL
SELECT 'poblacion_costos' AS "table", 'poblacion' AS "column", count(*) FILTER (WHERE (CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(poblacion) AS DOUBLE) END) IS NULL) AS failures FROM population_rows
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_bajo_hospedaje' AS "column", count(*) FILTER (WHERE (CASE WHEN costo_bajo_hospedaje IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_hospedaje END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN costo_bajo_hospedaje IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_hospedaje END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_bajo_hospedaje) AS BIGINT) END) IS NULL) AS failures FROM population_rows
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_promedio_comida' AS "column", count(*) FILTER (WHERE (CASE WHEN costo_promedio_comida IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_comida END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN costo_promedio_comida IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_comida END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_promedio_comida) AS BIGINT) END) IS NULL) AS failures FROM population_rows
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_bajo_transporte' AS "column", count(*) FILTER (WHERE (CASE WHEN costo_bajo_transporte IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_transporte END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN costo_bajo_transporte IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_bajo_transporte END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_bajo_transporte) AS BIGINT) END) IS NULL) AS failures FROM population_rows
UNION ALL
SELECT 'poblacion_costos' AS "table", 'costo_promedio_entretenimiento' AS "column", count(*) FILTER (WHERE (CASE WHEN costo_promedio_entretenimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_entretenimiento END) IS NOT NULL AND (CASE WHEN regexp_full_match(CASE WHEN costo_promedio_entretenimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE costo_promedio_entretenimiento END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(costo_promedio_entretenimiento) AS BIGINT) END) IS NULL) AS failures FROM population_rows
