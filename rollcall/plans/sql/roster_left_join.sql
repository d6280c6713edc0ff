-- Unit roster rows with the pivot's counts by exact e-mail; null where none.
SELECT r.unit, r.job_class, r.name, r.email,
    p.created_0,
    p.modified_0,
    p.created_ytd_0,
    p.collab_created_0,
    p.collab_modified_0,
    p.collab_created_ytd_0,
    p.created_1,
    p.modified_1,
    p.created_ytd_1,
    p.collab_created_1,
    p.collab_modified_1,
    p.collab_created_ytd_1,
    p.created_2,
    p.modified_2,
    p.created_ytd_2,
    p.collab_created_2,
    p.collab_modified_2,
    p.collab_created_ytd_2,
    p.created_3,
    p.modified_3,
    p.created_ytd_3,
    p.collab_created_3,
    p.collab_modified_3,
    p.collab_created_ytd_3,
    p.created_4,
    p.modified_4,
    p.created_ytd_4,
    p.collab_created_4,
    p.collab_modified_4,
    p.collab_created_ytd_4,
    p.created_5,
    p.modified_5,
    p.created_ytd_5,
    p.collab_created_5,
    p.collab_modified_5,
    p.collab_created_ytd_5
FROM {{unit_roster}} r
LEFT JOIN {{module_metric_pivot}} p ON p.email = r.email AND r.email <> ''
