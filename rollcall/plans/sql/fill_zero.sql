-- roster_left_join with every null replaced by zero ('0' in text columns).
SELECT coalesce(unit, '0') AS unit, coalesce(job_class, '0') AS job_class, coalesce(name, '0') AS name,
    coalesce(email, '0') AS email,
    coalesce(created_0, 0) AS created_0,
    coalesce(modified_0, 0) AS modified_0,
    coalesce(created_ytd_0, 0) AS created_ytd_0,
    coalesce(collab_created_0, 0) AS collab_created_0,
    coalesce(collab_modified_0, 0) AS collab_modified_0,
    coalesce(collab_created_ytd_0, 0) AS collab_created_ytd_0,
    coalesce(created_1, 0) AS created_1,
    coalesce(modified_1, 0) AS modified_1,
    coalesce(created_ytd_1, 0) AS created_ytd_1,
    coalesce(collab_created_1, 0) AS collab_created_1,
    coalesce(collab_modified_1, 0) AS collab_modified_1,
    coalesce(collab_created_ytd_1, 0) AS collab_created_ytd_1,
    coalesce(created_2, 0) AS created_2,
    coalesce(modified_2, 0) AS modified_2,
    coalesce(created_ytd_2, 0) AS created_ytd_2,
    coalesce(collab_created_2, 0) AS collab_created_2,
    coalesce(collab_modified_2, 0) AS collab_modified_2,
    coalesce(collab_created_ytd_2, 0) AS collab_created_ytd_2,
    coalesce(created_3, 0) AS created_3,
    coalesce(modified_3, 0) AS modified_3,
    coalesce(created_ytd_3, 0) AS created_ytd_3,
    coalesce(collab_created_3, 0) AS collab_created_3,
    coalesce(collab_modified_3, 0) AS collab_modified_3,
    coalesce(collab_created_ytd_3, 0) AS collab_created_ytd_3,
    coalesce(created_4, 0) AS created_4,
    coalesce(modified_4, 0) AS modified_4,
    coalesce(created_ytd_4, 0) AS created_ytd_4,
    coalesce(collab_created_4, 0) AS collab_created_4,
    coalesce(collab_modified_4, 0) AS collab_modified_4,
    coalesce(collab_created_ytd_4, 0) AS collab_created_ytd_4,
    coalesce(created_5, 0) AS created_5,
    coalesce(modified_5, 0) AS modified_5,
    coalesce(created_ytd_5, 0) AS created_ytd_5,
    coalesce(collab_created_5, 0) AS collab_created_5,
    coalesce(collab_modified_5, 0) AS collab_modified_5,
    coalesce(collab_created_ytd_5, 0) AS collab_created_ytd_5
FROM {{roster_left_join}}
