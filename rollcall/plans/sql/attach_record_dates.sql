-- Each collaborator row with the dates of every record of the same module and id.
SELECT c.module, c.record_id, c."user", r.created, r.modified
FROM module_collaborators c
LEFT JOIN module_records r ON r.module = c.module AND r.record_id = c.record_id
