-- Named ageing rows, the name stripped of Unicode whitespace at both ends.
-- DuckDB, over the raw landing tables registered as views under their own names.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(CASE WHEN id_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE id_pais END, '\s*[+-]?[0-9]+\s*') THEN CAST(trim(id_pais) AS BIGINT) END AS id_pais,
         CASE WHEN nombre_pais IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE nombre_pais END AS nombre_pais,
         CASE WHEN capital IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE capital END AS capital,
         CASE WHEN continente IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE continente END AS continente,
         CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE region END AS region,
         CASE WHEN regexp_full_match(CASE WHEN poblacion IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE poblacion END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(poblacion) AS DOUBLE) END AS poblacion,
         CASE WHEN regexp_full_match(CASE WHEN tasa_de_envejecimiento IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE tasa_de_envejecimiento END, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(tasa_de_envejecimiento) AS DOUBLE) END AS tasa_de_envejecimiento
  FROM aging_rows
),
checked AS (
  SELECT * FROM typed
  WHERE NOT EXISTS (SELECT 1 FROM typed GROUP BY id_pais HAVING count(*) > 1 OR id_pais IS NULL)
)
SELECT id_pais, trim(nombre_pais, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS nombre_pais, continente, region, capital, poblacion,
       tasa_de_envejecimiento
FROM checked
WHERE nombre_pais IS NOT NULL
