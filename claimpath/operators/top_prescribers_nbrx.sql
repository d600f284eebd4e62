-- Top ten prescribers per product by patients who reached a fill, ties kept.
SELECT * FROM (
    SELECT product_group, provider_id, count(*) AS nbrx_count,
           CAST(rank() OVER (PARTITION BY product_group ORDER BY count(*) DESC) AS INTEGER) AS rnk
    FROM {nbrx_journey} WHERE provider_id IS NOT NULL AND first_fill_date IS NOT NULL GROUP BY 1, 2
) WHERE rnk <= 10
