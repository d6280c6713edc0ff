-- Per person and module, collaborations on records created in 2026-10-01 .. 2026-11-10.
WITH ca AS (
    SELECT c.module, c.record_id, a.email, r.created, r.modified
    FROM module_collaborators c
    LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
        ON c."user" IS NOT DISTINCT FROM a.full_name
    LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
)
SELECT module, email, count(record_id) AS n
FROM ca
WHERE email IS NOT NULL AND CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10'
GROUP BY module, email
