-- Idle periods per e-mail over twelve monthly reports; a streak is a group of idle periods with one offset.
WITH p AS (
    SELECT email, period, bool_and(zero_entries) AS idle, row_number() OVER (PARTITION BY email ORDER BY period) AS n
    FROM {{report_backfill}} b GROUP BY email, period
), s AS (
    SELECT email, max(n) AS last, count(*) AS length
    FROM (SELECT email, n, n - row_number() OVER (PARTITION BY email ORDER BY n) AS streak FROM p WHERE idle)
    GROUP BY email, streak
)
SELECT p.email,
       CAST(count_if(p.idle) AS BIGINT) AS idle_periods,
       coalesce((SELECT max(length) FROM s WHERE s.email = p.email), 0) AS longest_streak,
       coalesce((SELECT max(length) FROM s WHERE s.email = p.email AND s.last = 12), 0) AS current_streak,
       max(p.period) FILTER (NOT p.idle) AS last_active_period
FROM p GROUP BY p.email
