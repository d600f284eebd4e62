-- Journeys by stage, year and lifecycle status.
WITH j AS (SELECT * FROM {nbrx_journey})
SELECT '1-FIRST RX' AS category, CAST(year(first_rx_date) AS INTEGER) AS first_rx_year,
       first_rx_lifecycle_status, count(*) AS count_nbrxs
FROM j GROUP BY 2, 3
UNION ALL
SELECT '2-FIRST APPR', CAST(year(first_appr_date) AS INTEGER), first_appr_lifecycle_status, count(*)
FROM j GROUP BY 2, 3
UNION ALL
SELECT '3-FIRST FILL', CAST(year(first_fill_date) AS INTEGER), first_fill_lifecycle_status, count(*)
FROM j GROUP BY 2, 3
