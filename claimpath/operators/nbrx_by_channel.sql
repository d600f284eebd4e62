-- Fills per product and channel, and channel changes since the attempt.
SELECT product_group, first_fill_chnl_cd, count(*) AS nbrx_count,
       count(*) FILTER (WHERE first_rx_chnl_cd IS DISTINCT FROM first_fill_chnl_cd) AS channel_changed
FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL GROUP BY 1, 2
