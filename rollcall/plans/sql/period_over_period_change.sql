-- Unit roster rows' window totals in the reports of 2026-10 and 2026-11 and who newly dropped to zero.
WITH w(tag, lo, hi) AS (VALUES
    ('prev', DATE '2026-10-01', DATE '2026-11-10'),
    ('curr', DATE '2026-11-01', DATE '2026-12-10')
), t AS (
    SELECT a.email,
        count_if(w.tag = 'prev' AND a.role = 'reporter' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS created_prev,
        count_if(w.tag = 'curr' AND a.role = 'reporter' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS created_curr,
        count_if(w.tag = 'prev' AND a.role = 'collaborator' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS collab_created_prev,
        count_if(w.tag = 'curr' AND a.role = 'collaborator' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS collab_created_curr,
        count_if(w.tag = 'prev' AND (CAST(a.created AS DATE) BETWEEN w.lo AND w.hi OR CAST(a.modified AS DATE) BETWEEN w.lo AND w.hi)) AS any_prev,
        count_if(w.tag = 'curr' AND (CAST(a.created AS DATE) BETWEEN w.lo AND w.hi OR CAST(a.modified AS DATE) BETWEEN w.lo AND w.hi)) AS any_curr
    FROM {{activity_rows}} a, w GROUP BY a.email
)
SELECT r.name, r.email,
       CAST(coalesce(t.created_prev, 0) AS BIGINT) AS created_prev,
       CAST(coalesce(t.created_curr, 0) AS BIGINT) AS created_curr,
       CAST(coalesce(t.collab_created_prev, 0) AS BIGINT) AS collab_created_prev,
       CAST(coalesce(t.collab_created_curr, 0) AS BIGINT) AS collab_created_curr,
       (coalesce(t.any_prev, 0) > 0 AND coalesce(t.any_curr, 0) = 0) AS newly_zero
FROM {{unit_roster}} r LEFT JOIN t ON t.email = r.email AND r.email <> ''
