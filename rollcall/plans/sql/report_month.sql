-- Report month (first day of the previous month) of each activity date taken as a run date.
SELECT DISTINCT activity_date AS as_of,
       CAST(date_trunc('month', activity_date) - INTERVAL 1 MONTH AS DATE) AS report_month
FROM module_records WHERE activity_date IS NOT NULL
