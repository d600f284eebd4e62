-- Journeys by days from first attempt to first fill.
SELECT product_group,
       CASE WHEN days_rx_to_fill IS NULL THEN 'NOT FILLED' WHEN days_rx_to_fill < 0 THEN '<0'
            WHEN days_rx_to_fill = 0 THEN '0' WHEN days_rx_to_fill <= 7 THEN '1-7'
            WHEN days_rx_to_fill <= 30 THEN '8-30' WHEN days_rx_to_fill <= 90 THEN '31-90'
            ELSE '>90' END AS bucket,
       count(*) AS journeys
FROM {nbrx_journey} GROUP BY 1, 2
