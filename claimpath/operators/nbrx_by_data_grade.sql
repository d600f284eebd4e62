-- Journeys per product and first-attempt data grade.
SELECT product_group, first_rx_data_grade, max(first_rx_lifecycle_status) AS first_rx_lifecycle_status,
       max(first_rx_plan_lvl) AS first_rx_plan_lvl, count(*) AS journeys,
       count(first_fill_date) AS filled
FROM {nbrx_journey} GROUP BY 1, 2
