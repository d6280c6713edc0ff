-- Every unit roster row once per catalog module, with that module's six counts.
SELECT c.module, c.label,
       coalesce(r.unit, '0') AS unit, coalesce(r.job_class, '0') AS job_class, r.name, r.email,
       coalesce(a.created, 0) AS created, coalesce(a.modified, 0) AS modified,
       coalesce(a.created_ytd, 0) AS created_ytd, coalesce(a.collab_created, 0) AS collab_created,
       coalesce(a.collab_modified, 0) AS collab_modified, coalesce(a.collab_created_ytd, 0) AS collab_created_ytd
FROM {{unit_roster}} r
CROSS JOIN module_catalog c
LEFT JOIN {{activity_counts}} a ON a.module = c.module AND a.email = r.email AND r.email <> ''
