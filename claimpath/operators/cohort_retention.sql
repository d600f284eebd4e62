-- Share of each monthly new-to-brand cohort with a paid fill k months later.
WITH RECURSIVE latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prim_claim_id ORDER BY load_ts DESC) AS rn
        FROM rx_claims) WHERE rn = 1
),
p AS (
    SELECT l.patient_id, pr.product_group, l.svc_dt,
           CASE WHEN l.days_supply_cnt IS NULL OR l.days_supply_cnt < 1 THEN 1 ELSE l.days_supply_cnt END AS s,
           row_number() OVER (PARTITION BY l.patient_id, pr.product_group
                              ORDER BY l.svc_dt, CAST(l.prim_claim_id AS VARCHAR)) AS rn
    FROM latest l JOIN ndc_products pr ON l.ndc_cd = pr.ndc
    WHERE pr.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND l.claim_typ = 'PD' AND l.encounter_final_claim_yn IS NOT NULL
      AND l.patient_id IS NOT NULL AND l.svc_dt IS NOT NULL
),
walk(patient_id, product_group, rn, svc_dt, start_d, end_d, ep) AS (
    SELECT patient_id, product_group, rn, svc_dt, svc_dt, svc_dt + s - 1, 1 FROM p WHERE rn = 1
    UNION ALL
    SELECT p.patient_id, p.product_group, p.rn, p.svc_dt,
           greatest(p.svc_dt, w.end_d + 1), greatest(p.svc_dt, w.end_d + 1) + p.s - 1,
           w.ep + CASE WHEN p.svc_dt - w.end_d - 1 > 60 THEN 1 ELSE 0 END
    FROM walk w JOIN p ON p.patient_id = w.patient_id AND p.product_group = w.product_group
                      AND p.rn = w.rn + 1
),
cohort AS (SELECT patient_id, product_group, CAST(date_trunc('month', first_fill_date) AS DATE) AS cohort_month
           FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL),
sizes AS (SELECT product_group, cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1, 2),
grid AS (SELECT s.*, CAST(k.k AS INTEGER) AS month_offset FROM sizes s, range(0, 13) k(k)),
active AS (
    SELECT c.product_group, c.cohort_month,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', p.svc_dt) AS DATE)) AS INTEGER) AS month_offset,
           count(DISTINCT c.patient_id) AS active_patients
    FROM cohort c JOIN p ON p.patient_id = c.patient_id AND p.product_group = c.product_group
    GROUP BY 1, 2, 3
)
SELECT g.product_group, g.cohort_month, g.month_offset, g.cohort_size,
       coalesce(a.active_patients, 0) AS active_patients,
       coalesce(a.active_patients, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.product_group = g.product_group
     AND a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset
