-- First attempts with another eligible claim of the same patient, product and day.
WITH b AS (
    SELECT DISTINCT c.prim_claim_id, c.patient_id, c.svc_dt, p.product_group
    FROM rx_claims c JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND c.claim_typ IN ('RJ', 'RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL
),
j AS (SELECT patient_id, product_group, first_rx_date,
             CAST(split_part(first_rx_seq, '-', 5) AS BIGINT) AS winner FROM {nbrx_journey})
SELECT j.product_group, count(*) AS first_attempts,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM b WHERE b.patient_id = j.patient_id
            AND b.product_group = j.product_group AND b.svc_dt = j.first_rx_date
            AND b.prim_claim_id <> j.winner)) AS with_rival
FROM j GROUP BY 1
