-- Per catalog module, collaborator rows with an id and those whose record is missing.
WITH c AS (
    SELECT m.module, m.record_id,
           NOT EXISTS (SELECT 1 FROM module_records r WHERE r.module = m.module AND r.record_id = m.record_id) AS orphan
    FROM module_collaborators m WHERE m.record_id IS NOT NULL
)
SELECT k.module, k.label,
       CAST(count(c.module) AS BIGINT) AS collaborator_rows,
       CAST(count_if(c.orphan) AS BIGINT) AS orphan_rows
FROM module_catalog k LEFT JOIN c ON c.module = k.module
GROUP BY k.module, k.label
