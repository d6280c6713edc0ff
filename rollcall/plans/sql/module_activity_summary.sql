-- Per catalog module, the six activity counts summed over every e-mail.
SELECT c.module, c.label,
       CAST(coalesce(sum(a.created), 0) AS BIGINT) AS created,
       CAST(coalesce(sum(a.modified), 0) AS BIGINT) AS modified,
       CAST(coalesce(sum(a.created_ytd), 0) AS BIGINT) AS created_ytd,
       CAST(coalesce(sum(a.collab_created), 0) AS BIGINT) AS collab_created,
       CAST(coalesce(sum(a.collab_modified), 0) AS BIGINT) AS collab_modified,
       CAST(coalesce(sum(a.collab_created_ytd), 0) AS BIGINT) AS collab_created_ytd
FROM module_catalog c
LEFT JOIN {{activity_counts}} a ON a.module = c.module
GROUP BY c.module, c.label
