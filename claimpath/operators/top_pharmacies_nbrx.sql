-- Top ten pharmacies per product by first attempts, ties kept.
SELECT * FROM (
    SELECT product_group, pharmacy_id, count(*) AS nbrx_count,
           CAST(rank() OVER (PARTITION BY product_group ORDER BY count(*) DESC) AS INTEGER) AS rnk
    FROM {nbrx_journey} WHERE pharmacy_id IS NOT NULL GROUP BY 1, 2
) WHERE rnk <= 10
