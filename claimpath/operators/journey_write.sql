-- The journey as written and read back.
SELECT * FROM {nbrx_journey}
