-- Per day, module and e-mail: rows created and modified on that day, as reporter and as collaborator.
WITH days AS (
    SELECT CAST(created AS DATE) AS day, module, email, role, 1 AS c, 0 AS m FROM {{activity_rows}} a
    UNION ALL
    SELECT CAST(modified AS DATE), module, email, role, 0, 1 FROM {{activity_rows}} a
)
SELECT day, module, email,
       CAST(coalesce(sum(c) FILTER (role = 'reporter'), 0) AS BIGINT) AS created,
       CAST(coalesce(sum(m) FILTER (role = 'reporter'), 0) AS BIGINT) AS modified,
       CAST(coalesce(sum(c) FILTER (role = 'collaborator'), 0) AS BIGINT) AS collab_created,
       CAST(coalesce(sum(m) FILTER (role = 'collaborator'), 0) AS BIGINT) AS collab_modified
FROM days WHERE day IS NOT NULL
GROUP BY day, module, email
