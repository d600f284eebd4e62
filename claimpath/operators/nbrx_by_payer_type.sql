-- Fills per product and payer type of the fill's plan.
SELECT j.product_group, pp.plan_type, count(*) AS nbrx_count, avg(j.first_fill_prim_copay) AS avg_prim_copay
FROM {nbrx_journey} j LEFT JOIN payer_plans pp ON j.first_fill_prim_plan_key = pp.plan_key
WHERE j.first_fill_date IS NOT NULL GROUP BY 1, 2
