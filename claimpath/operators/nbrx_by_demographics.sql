-- Journeys and fills per product, gender and age band at the first attempt.
WITH people AS (SELECT DISTINCT ON (patient_id) patient_id, gender_cd, birth_year FROM patient_activity),
j AS (
    SELECT j.product_group, p.gender_cd, year(j.first_rx_date) - p.birth_year AS age, j.first_fill_date
    FROM {nbrx_journey} j LEFT JOIN people p ON j.patient_id = p.patient_id
)
SELECT product_group, gender_cd,
       CASE WHEN age IS NULL OR age < 0 THEN 'UNKNOWN' WHEN age >= 75 THEN '75+'
            WHEN age >= 65 THEN '65-74' WHEN age >= 50 THEN '50-64' WHEN age >= 35 THEN '35-49'
            WHEN age >= 18 THEN '18-34' ELSE '0-17' END AS age_band,
       count(*) AS journeys, count(first_fill_date) AS filled
FROM j GROUP BY 1, 2, 3
