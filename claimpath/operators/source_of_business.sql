-- Product filled just before a fill that was not new to the class.
WITH f AS (SELECT patient_id, product_group, first_fill_seq, new_to_class_fill_flag
           FROM {nbrx_journey} WHERE first_fill_seq IS NOT NULL)
SELECT a.product_group,
       (SELECT b.product_group FROM f b WHERE b.patient_id = a.patient_id
          AND b.first_fill_seq < a.first_fill_seq ORDER BY b.first_fill_seq DESC LIMIT 1) AS source_product_group,
       count(*) AS patients
FROM f a WHERE a.new_to_class_fill_flag = 'N' GROUP BY 1, 2
