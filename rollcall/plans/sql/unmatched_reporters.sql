-- Reporter e-mails on neither roster, with their record counts.
WITH roster AS (
    SELECT email FROM {{unit_roster}} UNION SELECT email FROM {{name_roster}}
)
SELECT reported_by_email AS email,
       CAST(count(record_id) AS BIGINT) AS records,
       CAST(count_if(coalesce(record_id IS NOT NULL
                     AND CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false)) AS BIGINT) AS window_records
FROM module_records
WHERE reported_by_email IS NOT NULL AND reported_by_email NOT IN (SELECT email FROM roster)
GROUP BY reported_by_email
