-- New-to-brand fills per product and month of first fill.
SELECT product_group, CAST(date_trunc('month', first_fill_date) AS DATE) AS fill_month,
       count(*) AS nbrx_count, count(*) FILTER (WHERE new_to_class_fill_flag = 'Y') AS new_to_class_count
FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL GROUP BY 1, 2
