-- Journeys whose patient was observable a full year before the first attempt.
SELECT j.patient_id, j.product_group, j.first_rx_date,
       EXISTS (SELECT 1 FROM patient_activity a WHERE a.patient_id = j.patient_id
               AND a.first_activity_dt <= j.first_rx_date - INTERVAL 365 DAY
               AND a.last_activity_dt >= j.first_rx_date) AS eligible
FROM {nbrx_journey} j
