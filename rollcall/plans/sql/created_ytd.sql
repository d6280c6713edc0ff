-- Per reporter and module, all own records (no date filter).
SELECT module, reported_by_email AS email, count(record_id) AS n
FROM module_records
WHERE reported_by_email IS NOT NULL
GROUP BY module, reported_by_email
