-- Per reporter and module, records created in 2026-10-01 .. 2026-11-10.
SELECT module, reported_by_email AS email, count(record_id) AS n
FROM module_records
WHERE reported_by_email IS NOT NULL
  AND CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10'
GROUP BY module, reported_by_email
