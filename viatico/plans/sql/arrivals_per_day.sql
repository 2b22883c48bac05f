-- Cost lines per collection and UTC arrival date.
-- DuckDB, over the raw landing tables registered as views under their own names.
SELECT collection, CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS lines
FROM cost_docs
GROUP BY collection, day
