-- First 1,000 journey rows by patient and product.
SELECT * FROM {nbrx_journey} ORDER BY patient_id, product_group LIMIT 1000
