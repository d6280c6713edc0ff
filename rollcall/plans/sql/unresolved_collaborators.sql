-- Collaborator names that match no active account.
SELECT c."user",
       CAST(count(*) AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM user_export u
               WHERE u.full_name = c."user" AND (TRY_CAST(u.is_active AS DOUBLE) IS DISTINCT FROM 1)) AS inactive_match
FROM module_collaborators c
WHERE c."user" IS NOT NULL
  AND c."user" NOT IN (SELECT full_name FROM user_export
                       WHERE TRY_CAST(is_active AS DOUBLE) = 1 AND full_name IS NOT NULL)
GROUP BY c."user"
