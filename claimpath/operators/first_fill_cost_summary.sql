-- Cost of first fills per product and channel.
SELECT product_group, first_fill_chnl_cd, count(*) AS fills, avg(first_fill_prim_copay) AS avg_prim_copay,
       avg(first_fill_opc) AS avg_opc, count(*) FILTER (WHERE first_fill_opc = 0) AS zero_opc_fills
FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL GROUP BY 1, 2
