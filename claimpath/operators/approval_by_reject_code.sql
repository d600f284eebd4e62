-- Outcomes of rejected first attempts by resolved reject code.
SELECT product_group, first_rx_rej_code, count(*) AS attempts, count(first_appr_date) AS approved,
       count(first_fill_date) AS filled, count(first_appr_date) / count(*) AS approval_rate
FROM {nbrx_journey} WHERE first_rx_status = 'RJ' GROUP BY 1, 2
