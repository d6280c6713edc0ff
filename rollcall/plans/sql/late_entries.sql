-- Records with activity in October 2026 entered after the 2026-11-10 cut-off, per module and reporter.
SELECT module, reported_by_email AS email,
       CAST(count(*) AS BIGINT) AS late_records,
       CAST(max(datediff('day', DATE '2026-11-10', CAST(created AS DATE))) AS INTEGER) AS max_days_late
FROM module_records
WHERE reported_by_email IS NOT NULL AND record_id IS NOT NULL
  AND activity_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
  AND CAST(created AS DATE) > DATE '2026-11-10'
GROUP BY module, reported_by_email
