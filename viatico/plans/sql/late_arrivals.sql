-- Lines that landed more than 24 hours after the UTC stamp in their export file name.
-- DuckDB, over the raw landing tables registered as views under their own names.
WITH timed AS (
  SELECT doc_line_id, collection, file_name,
         epoch_us(arrived_at)
           - epoch_us(strptime(regexp_extract(file_name, 'export_([0-9]{8}T[0-9]{4})', 1), '%Y%m%dT%H%M')) AS delay_us
  FROM cost_docs
)
SELECT doc_line_id, collection, file_name, CAST(delay_us // 1000000 AS BIGINT) AS delay_seconds
FROM timed
WHERE delay_us > 86400000000
