-- Activity rows of unit roster people with a date in the window 2026-10-01 .. 2026-11-10.
WITH act AS (
    SELECT module, 'reporter' AS role, record_id, reported_by_email AS email, created, modified
    FROM module_records
    UNION ALL
    SELECT c.module, 'collaborator' AS role, c.record_id, a.email, r.created, r.modified
    FROM module_collaborators c
    LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
        ON c."user" IS NOT DISTINCT FROM a.full_name
    LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
), roster AS (SELECT DISTINCT email FROM {{unit_roster}}), flagged AS (
    SELECT module, role, record_id, email, created, modified,
           coalesce(CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS in_created,
           coalesce(CAST(modified AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS in_modified
    FROM act
)
SELECT * FROM flagged
WHERE record_id IS NOT NULL AND (in_created OR in_modified)
  AND email IN (SELECT email FROM roster)
