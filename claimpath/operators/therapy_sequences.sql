-- Patients per order in which they started paid therapy on basket products.
SELECT sequence, count(*) AS patients FROM (
    SELECT patient_id, string_agg(product_group, ' > ' ORDER BY first_fill_seq) AS sequence
    FROM {nbrx_journey} WHERE first_fill_seq IS NOT NULL GROUP BY 1
) GROUP BY 1
