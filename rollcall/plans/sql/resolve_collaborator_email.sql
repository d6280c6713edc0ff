-- Each collaborator row with the e-mail of every active account of the same exact name.
SELECT c.module, c.record_id, c."user", a.email
FROM module_collaborators c
LEFT JOIN (SELECT full_name, email FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1) a
    ON c."user" IS NOT DISTINCT FROM a.full_name
