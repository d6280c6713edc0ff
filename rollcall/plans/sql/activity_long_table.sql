-- Own records for their reporter plus credited collaborations, tagged by role.
SELECT module, 'reporter' AS role, record_id, reported_by_email AS email, created, modified
FROM module_records
UNION ALL
SELECT c.module, 'collaborator' AS role, c.record_id, a.email, r.created, r.modified
FROM module_collaborators c
LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
    ON c."user" IS NOT DISTINCT FROM a.full_name
LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
