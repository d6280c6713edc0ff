-- One row per e-mail of activity_counts with 36 module-by-metric counts.
SELECT email,
    CAST(sum(CASE WHEN module = 0 THEN created ELSE 0 END) AS BIGINT) AS created_0,
    CAST(sum(CASE WHEN module = 0 THEN modified ELSE 0 END) AS BIGINT) AS modified_0,
    CAST(sum(CASE WHEN module = 0 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_0,
    CAST(sum(CASE WHEN module = 0 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_0,
    CAST(sum(CASE WHEN module = 0 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_0,
    CAST(sum(CASE WHEN module = 0 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_0,
    CAST(sum(CASE WHEN module = 1 THEN created ELSE 0 END) AS BIGINT) AS created_1,
    CAST(sum(CASE WHEN module = 1 THEN modified ELSE 0 END) AS BIGINT) AS modified_1,
    CAST(sum(CASE WHEN module = 1 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_1,
    CAST(sum(CASE WHEN module = 1 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_1,
    CAST(sum(CASE WHEN module = 1 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_1,
    CAST(sum(CASE WHEN module = 1 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_1,
    CAST(sum(CASE WHEN module = 2 THEN created ELSE 0 END) AS BIGINT) AS created_2,
    CAST(sum(CASE WHEN module = 2 THEN modified ELSE 0 END) AS BIGINT) AS modified_2,
    CAST(sum(CASE WHEN module = 2 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_2,
    CAST(sum(CASE WHEN module = 2 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_2,
    CAST(sum(CASE WHEN module = 2 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_2,
    CAST(sum(CASE WHEN module = 2 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_2,
    CAST(sum(CASE WHEN module = 3 THEN created ELSE 0 END) AS BIGINT) AS created_3,
    CAST(sum(CASE WHEN module = 3 THEN modified ELSE 0 END) AS BIGINT) AS modified_3,
    CAST(sum(CASE WHEN module = 3 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_3,
    CAST(sum(CASE WHEN module = 3 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_3,
    CAST(sum(CASE WHEN module = 3 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_3,
    CAST(sum(CASE WHEN module = 3 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_3,
    CAST(sum(CASE WHEN module = 4 THEN created ELSE 0 END) AS BIGINT) AS created_4,
    CAST(sum(CASE WHEN module = 4 THEN modified ELSE 0 END) AS BIGINT) AS modified_4,
    CAST(sum(CASE WHEN module = 4 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_4,
    CAST(sum(CASE WHEN module = 4 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_4,
    CAST(sum(CASE WHEN module = 4 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_4,
    CAST(sum(CASE WHEN module = 4 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_4,
    CAST(sum(CASE WHEN module = 5 THEN created ELSE 0 END) AS BIGINT) AS created_5,
    CAST(sum(CASE WHEN module = 5 THEN modified ELSE 0 END) AS BIGINT) AS modified_5,
    CAST(sum(CASE WHEN module = 5 THEN created_ytd ELSE 0 END) AS BIGINT) AS created_ytd_5,
    CAST(sum(CASE WHEN module = 5 THEN collab_created ELSE 0 END) AS BIGINT) AS collab_created_5,
    CAST(sum(CASE WHEN module = 5 THEN collab_modified ELSE 0 END) AS BIGINT) AS collab_modified_5,
    CAST(sum(CASE WHEN module = 5 THEN collab_created_ytd ELSE 0 END) AS BIGINT) AS collab_created_ytd_5
FROM {{activity_counts}}
GROUP BY email
