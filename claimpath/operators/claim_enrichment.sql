-- Grade attributes and channel of each distinct delivery.
SELECT c.prim_claim_id, c.load_ts, c.data_grade, c.pharmacy_id,
       g.lifecycle_status, g.plan_lvl, g.pt_fin_data_lvl, g.cob_yn, ph.chnl_cd
FROM (SELECT DISTINCT prim_claim_id, load_ts, data_grade, pharmacy_id FROM rx_claims) c
LEFT JOIN data_grades g ON c.data_grade = g.data_grade
LEFT JOIN pharmacies ph ON c.pharmacy_id = ph.pharmacy_id
