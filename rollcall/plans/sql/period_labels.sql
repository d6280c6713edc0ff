-- Header and output labels of the report month of each activity date.
SELECT DISTINCT activity_date AS as_of,
       strftime(date_trunc('month', activity_date) - INTERVAL 1 MONTH, '%b-%Y') AS header_label,
       strftime(date_trunc('month', activity_date) - INTERVAL 1 MONTH, '%Y-%m') AS output_label
FROM module_records WHERE activity_date IS NOT NULL
