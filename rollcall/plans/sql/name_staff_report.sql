-- The name-based agency's report for the run of 2026-11-15 (report month Oct-2026).
WITH j AS (
    SELECT r.full_name, r.email,
        coalesce(p.created_0, 0) AS created_0,
        coalesce(p.modified_0, 0) AS modified_0,
        coalesce(p.created_ytd_0, 0) AS created_ytd_0,
        coalesce(p.collab_created_0, 0) AS collab_created_0,
        coalesce(p.collab_modified_0, 0) AS collab_modified_0,
        coalesce(p.collab_created_ytd_0, 0) AS collab_created_ytd_0,
        coalesce(p.created_1, 0) AS created_1,
        coalesce(p.modified_1, 0) AS modified_1,
        coalesce(p.created_ytd_1, 0) AS created_ytd_1,
        coalesce(p.collab_created_1, 0) AS collab_created_1,
        coalesce(p.collab_modified_1, 0) AS collab_modified_1,
        coalesce(p.collab_created_ytd_1, 0) AS collab_created_ytd_1,
        coalesce(p.created_2, 0) AS created_2,
        coalesce(p.modified_2, 0) AS modified_2,
        coalesce(p.created_ytd_2, 0) AS created_ytd_2,
        coalesce(p.collab_created_2, 0) AS collab_created_2,
        coalesce(p.collab_modified_2, 0) AS collab_modified_2,
        coalesce(p.collab_created_ytd_2, 0) AS collab_created_ytd_2,
        coalesce(p.created_3, 0) AS created_3,
        coalesce(p.modified_3, 0) AS modified_3,
        coalesce(p.created_ytd_3, 0) AS created_ytd_3,
        coalesce(p.collab_created_3, 0) AS collab_created_3,
        coalesce(p.collab_modified_3, 0) AS collab_modified_3,
        coalesce(p.collab_created_ytd_3, 0) AS collab_created_ytd_3,
        coalesce(p.created_4, 0) AS created_4,
        coalesce(p.modified_4, 0) AS modified_4,
        coalesce(p.created_ytd_4, 0) AS created_ytd_4,
        coalesce(p.collab_created_4, 0) AS collab_created_4,
        coalesce(p.collab_modified_4, 0) AS collab_modified_4,
        coalesce(p.collab_created_ytd_4, 0) AS collab_created_ytd_4,
        coalesce(p.created_5, 0) AS created_5,
        coalesce(p.modified_5, 0) AS modified_5,
        coalesce(p.created_ytd_5, 0) AS created_ytd_5,
        coalesce(p.collab_created_5, 0) AS collab_created_5,
        coalesce(p.collab_modified_5, 0) AS collab_modified_5,
        coalesce(p.collab_created_ytd_5, 0) AS collab_created_ytd_5
    FROM {{name_roster}} r
    LEFT JOIN {{module_metric_pivot}} p ON p.email = r.email AND r.email <> ''
), t AS (
    SELECT *,
        created_0 + created_1 + created_2 + created_3 + created_4 + created_5 AS t_created,
        modified_0 + modified_1 + modified_2 + modified_3 + modified_4 + modified_5 AS t_modified,
        created_ytd_0 + created_ytd_1 + created_ytd_2 + created_ytd_3 + created_ytd_4 + created_ytd_5 AS t_created_ytd,
        collab_created_0 + collab_created_1 + collab_created_2 + collab_created_3 + collab_created_4 + collab_created_5 AS t_collab_created,
        collab_modified_0 + collab_modified_1 + collab_modified_2 + collab_modified_3 + collab_modified_4 + collab_modified_5 AS t_collab_modified,
        collab_created_ytd_0 + collab_created_ytd_1 + collab_created_ytd_2 + collab_created_ytd_3 + collab_created_ytd_4 + collab_created_ytd_5 AS t_collab_created_ytd
    FROM j
)
SELECT
    (t_created = 0 AND t_modified = 0 AND t_collab_created = 0 AND t_collab_modified = 0) AS "0 Entries",
    full_name AS "Name",
    email AS "Email",
    t_created AS "Total Entries Created Oct-2026",
    t_modified AS "Total Entries Modified Oct-2026",
    t_created_ytd AS "Total Entries Created YTD",
    t_collab_created AS "Total Entries Collaborated Created Oct-2026",
    t_collab_modified AS "Total Entries Collaborated Modified Oct-2026",
    t_collab_created_ytd AS "Total Entries Collaborated Created YTD",
    created_0 AS "Program Activities Created Oct-2026",
    modified_0 AS "Program Activities Modified Oct-2026",
    created_ytd_0 AS "Program Activities Created YTD",
    collab_created_0 AS "Program Activities Collaborated Created Oct-2026",
    collab_modified_0 AS "Program Activities Collaborated Modified Oct-2026",
    collab_created_ytd_0 AS "Program Activities Collaborated Created YTD",
    created_1 AS "Indirect Activities Created Oct-2026",
    modified_1 AS "Indirect Activities Modified Oct-2026",
    created_ytd_1 AS "Indirect Activities Created YTD",
    collab_created_1 AS "Indirect Activities Collaborated Created Oct-2026",
    collab_modified_1 AS "Indirect Activities Collaborated Modified Oct-2026",
    collab_created_ytd_1 AS "Indirect Activities Collaborated Created YTD",
    created_2 AS "Coalitions Created Oct-2026",
    modified_2 AS "Coalitions Modified Oct-2026",
    created_ytd_2 AS "Coalitions Created YTD",
    collab_created_2 AS "Coalitions Collaborated Created Oct-2026",
    collab_modified_2 AS "Coalitions Collaborated Modified Oct-2026",
    collab_created_ytd_2 AS "Coalitions Collaborated Created YTD",
    created_3 AS "Partnerships Created Oct-2026",
    modified_3 AS "Partnerships Modified Oct-2026",
    created_ytd_3 AS "Partnerships Created YTD",
    collab_created_3 AS "Partnerships Collaborated Created Oct-2026",
    collab_modified_3 AS "Partnerships Collaborated Modified Oct-2026",
    collab_created_ytd_3 AS "Partnerships Collaborated Created YTD",
    created_4 AS "PSE Created Oct-2026",
    modified_4 AS "PSE Modified Oct-2026",
    created_ytd_4 AS "PSE Created YTD",
    collab_created_4 AS "PSE Collaborated Created Oct-2026",
    collab_modified_4 AS "PSE Collaborated Modified Oct-2026",
    collab_created_ytd_4 AS "PSE Collaborated Created YTD",
    created_5 AS "Success Stories Created Oct-2026",
    modified_5 AS "Success Stories Modified Oct-2026",
    created_ytd_5 AS "Success Stories Created YTD",
    collab_created_5 AS "Success Stories Collaborated Created Oct-2026",
    collab_modified_5 AS "Success Stories Collaborated Modified Oct-2026",
    collab_created_ytd_5 AS "Success Stories Collaborated Created YTD"
FROM t
ORDER BY full_name, email
