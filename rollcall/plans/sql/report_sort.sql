-- Unit report order: 1-based position with the identity columns.
SELECT row_number() OVER (ORDER BY TRY_CAST(unit AS DOUBLE) NULLS LAST, unit, name, email, job_class) AS position,
       unit, job_class, name, email
FROM (
    SELECT coalesce(unit, '0') AS unit, coalesce(job_class, '0') AS job_class, name, email
    FROM {{unit_roster}}
)
