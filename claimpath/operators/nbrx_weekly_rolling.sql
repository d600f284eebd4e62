-- Weekly first fills per product with a trailing four-week average.
WITH w AS (
    SELECT product_group, CAST(date_trunc('week', first_fill_date) AS DATE) AS week_start, count(*) AS n
    FROM {nbrx_journey} WHERE first_fill_date IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT product_group, min(week_start) AS lo, max(week_start) AS hi FROM w GROUP BY 1),
cal AS (
    SELECT s.product_group, CAST(g.week_start AS DATE) AS week_start
    FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 7 DAY)) AS week_start) g
),
f AS (
    SELECT c.product_group, c.week_start, coalesce(w.n, 0) AS nbrx_count
    FROM cal c LEFT JOIN w ON c.product_group = w.product_group AND c.week_start = w.week_start
)
SELECT product_group, week_start, nbrx_count,
       sum(nbrx_count) OVER (PARTITION BY product_group ORDER BY week_start
                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) / 4.0 AS rolling_4wk_avg
FROM f
