-- Records and collaborators of every catalog module as one long table.
SELECT 'record' AS kind, r.module, c.label, r.record_id, r.reported_by_email AS email,
       CAST(NULL AS VARCHAR) AS "user", r.created, r.modified
FROM module_records r JOIN module_catalog c ON c.module = r.module
UNION ALL
SELECT 'collaborator' AS kind, m.module, c.label, m.record_id, CAST(NULL AS VARCHAR) AS email,
       m."user", CAST(NULL AS TIMESTAMP) AS created, CAST(NULL AS TIMESTAMP) AS modified
FROM module_collaborators m JOIN module_catalog c ON c.module = m.module
