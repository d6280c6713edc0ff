-- Per e-mail, each metric summed over the six modules.
SELECT email,
    CAST(created_0 + created_1 + created_2 + created_3 + created_4 + created_5 AS BIGINT) AS created,
    CAST(modified_0 + modified_1 + modified_2 + modified_3 + modified_4 + modified_5 AS BIGINT) AS modified,
    CAST(created_ytd_0 + created_ytd_1 + created_ytd_2 + created_ytd_3 + created_ytd_4 + created_ytd_5 AS BIGINT) AS created_ytd,
    CAST(collab_created_0 + collab_created_1 + collab_created_2 + collab_created_3 + collab_created_4 + collab_created_5 AS BIGINT) AS collab_created,
    CAST(collab_modified_0 + collab_modified_1 + collab_modified_2 + collab_modified_3 + collab_modified_4 + collab_modified_5 AS BIGINT) AS collab_modified,
    CAST(collab_created_ytd_0 + collab_created_ytd_1 + collab_created_ytd_2 + collab_created_ytd_3 + collab_created_ytd_4 + collab_created_ytd_5 AS BIGINT) AS collab_created_ytd
FROM {{module_metric_pivot}}
