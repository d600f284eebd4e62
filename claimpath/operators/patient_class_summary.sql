-- One summary row per patient across the basket.
SELECT patient_id, min(product_group) FILTER (WHERE new_to_class_rx_flag = 'Y') AS first_product,
       min(first_rx_date) AS first_rx_date, min(first_fill_date) AS first_fill_date,
       count(*) AS products_tried, count(first_fill_date) AS products_filled
FROM {nbrx_journey} GROUP BY 1
