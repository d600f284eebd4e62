-- Journey rows against distinct patient and product pairs.
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT patient_id, product_group FROM {nbrx_journey})) AS distinct_keys,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT patient_id, product_group FROM {nbrx_journey})) AS passed
FROM {nbrx_journey}
