-- Approved journeys never filled, per product.
SELECT product_group, count(*) AS journeys, count(first_appr_date) AS approved,
       count(first_fill_date) AS filled,
       count(*) FILTER (WHERE first_appr_date IS NOT NULL AND first_fill_date IS NULL) AS abandoned,
       CASE WHEN count(first_appr_date) = 0 THEN NULL ELSE
            count(*) FILTER (WHERE first_appr_date IS NOT NULL AND first_fill_date IS NULL)
            / count(first_appr_date) END AS abandonment_rate
FROM {nbrx_journey} GROUP BY 1
