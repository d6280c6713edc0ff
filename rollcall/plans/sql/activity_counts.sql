-- Six activity counts per module and e-mail for the window 2026-10-01 .. 2026-11-10.
WITH act AS (
    SELECT module, 'reporter' AS role, record_id, reported_by_email AS email, created, modified
    FROM module_records
    UNION ALL
    SELECT c.module, 'collaborator' AS role, c.record_id, a.email, r.created, r.modified
    FROM module_collaborators c
    LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
        ON c."user" IS NOT DISTINCT FROM a.full_name
    LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
), flagged AS (
    SELECT module, role, email, record_id IS NOT NULL AS has_id,
           coalesce(CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS in_c,
           coalesce(CAST(modified AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS in_m
    FROM act WHERE email IS NOT NULL
)
SELECT module, email,
    CAST(count_if(role = 'reporter' AND has_id AND in_c) AS BIGINT) AS created,
    CAST(count_if(role = 'reporter' AND has_id AND in_m) AS BIGINT) AS modified,
    CAST(count_if(role = 'reporter' AND has_id) AS BIGINT) AS created_ytd,
    CAST(count_if(role = 'collaborator' AND has_id AND in_c) AS BIGINT) AS collab_created,
    CAST(count_if(role = 'collaborator' AND has_id AND in_m) AS BIGINT) AS collab_modified,
    CAST(count_if(role = 'collaborator' AND has_id) AS BIGINT) AS collab_created_ytd
FROM flagged
GROUP BY module, email
