-- Credited collaborations: resolved e-mail and the parent record's dates.
SELECT c.module, c.record_id, c."user", a.email, r.created, r.modified
FROM module_collaborators c
LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
    ON c."user" IS NOT DISTINCT FROM a.full_name
LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
