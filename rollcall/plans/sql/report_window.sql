-- Reporting window of each activity date taken as a run date: 1st of last month to the 10th.
SELECT DISTINCT activity_date AS as_of,
       CAST(date_trunc('month', activity_date) - INTERVAL 1 MONTH AS DATE) AS lo,
       CAST(date_trunc('month', activity_date) + INTERVAL 9 DAY AS DATE) AS hi
FROM module_records WHERE activity_date IS NOT NULL
