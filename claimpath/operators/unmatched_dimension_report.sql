-- Claims whose dimension keys are null or have no dimension row.
SELECT 'ndc_products' AS dimension,
       count(*) FILTER (WHERE ndc_cd IS NULL) AS null_rows,
       count(*) FILTER (WHERE ndc_cd IS NOT NULL AND ndc_cd NOT IN (SELECT ndc FROM ndc_products)) AS unmatched_rows,
       count(DISTINCT ndc_cd) FILTER (WHERE ndc_cd NOT IN (SELECT ndc FROM ndc_products)) AS unmatched_values
FROM rx_claims
UNION ALL
SELECT 'pharmacies',
       count(*) FILTER (WHERE pharmacy_id IS NULL),
       count(*) FILTER (WHERE pharmacy_id IS NOT NULL AND pharmacy_id NOT IN (SELECT pharmacy_id FROM pharmacies)),
       count(DISTINCT pharmacy_id) FILTER (WHERE pharmacy_id NOT IN (SELECT pharmacy_id FROM pharmacies))
FROM rx_claims
UNION ALL
SELECT 'data_grades',
       count(*) FILTER (WHERE data_grade IS NULL),
       count(*) FILTER (WHERE data_grade IS NOT NULL AND data_grade NOT IN (SELECT data_grade FROM data_grades)),
       count(DISTINCT data_grade) FILTER (WHERE data_grade NOT IN (SELECT data_grade FROM data_grades))
FROM rx_claims
UNION ALL
SELECT 'payer_plans',
       count(*) FILTER (WHERE prim_plan_key IS NULL),
       count(*) FILTER (WHERE prim_plan_key IS NOT NULL AND prim_plan_key NOT IN (SELECT plan_key FROM payer_plans)),
       count(DISTINCT prim_plan_key) FILTER (WHERE prim_plan_key NOT IN (SELECT plan_key FROM payer_plans))
FROM rx_claims
