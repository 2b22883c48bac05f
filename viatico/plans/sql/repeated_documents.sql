-- Line texts that occur on more than one line.
-- DuckDB, over the raw landing tables registered as views under their own names.
SELECT min(doc_line_id) AS first_line_id, count(*) AS copies, count(DISTINCT collection) AS collections
FROM cost_docs
GROUP BY body
HAVING count(*) > 1
