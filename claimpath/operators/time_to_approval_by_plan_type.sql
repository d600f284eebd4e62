-- Days to approval by payer type of the attempt's plan.
SELECT j.product_group, pp.plan_type, count(*) AS attempts, count(j.days_rx_to_appr) AS approved,
       avg(j.days_rx_to_appr) AS avg_days_to_appr,
       count(*) FILTER (WHERE j.days_rx_to_appr = 0) AS same_day_approved
FROM {nbrx_journey} j LEFT JOIN payer_plans pp ON j.first_rx_prim_plan_key = pp.plan_key
GROUP BY 1, 2
