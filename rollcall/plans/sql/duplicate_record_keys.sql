-- Record keys on two or more rows: rows, distinct rows over all columns and collaborator rows.
WITH k AS (
    SELECT module, record_id, count(*) AS rows,
           count(DISTINCT (record_id, module, name, reported_by, reported_by_email, unit,
                           activity_date, created, modified, description)) AS distinct_rows
    FROM module_records WHERE record_id IS NOT NULL
    GROUP BY module, record_id HAVING count(*) >= 2
)
SELECT k.module, k.record_id, CAST(k.rows AS BIGINT) AS rows, CAST(k.distinct_rows AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM module_collaborators c
             WHERE c.module = k.module AND c.record_id = k.record_id) AS BIGINT) AS collaborator_rows
FROM k
