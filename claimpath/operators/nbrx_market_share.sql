-- Share of each month's new-to-brand fills.
WITH m AS (
    SELECT CAST(date_trunc('month', first_fill_date) AS DATE) AS fill_month, product_group,
           count(*) AS nbrx_count
    FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL GROUP BY 1, 2
)
SELECT fill_month, product_group, nbrx_count,
       nbrx_count / sum(nbrx_count) OVER (PARTITION BY fill_month) AS share
FROM m
