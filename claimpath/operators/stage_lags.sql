-- Days between the milestones of each journey row.
SELECT patient_id, product_group, days_rx_to_appr, days_rx_to_fill, days_appr_to_fill
FROM {nbrx_journey}
