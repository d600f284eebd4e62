-- Journeys and fills by brand type of the attempt's product code.
SELECT j.product_group,
       CASE p.mkted_prod_typ_cd WHEN 'T' THEN 'BRAND' WHEN 'G' THEN 'GENERIC'
                                WHEN 'B' THEN 'BRANDED GENERIC' END AS brand_type,
       count(*) AS journeys, count(j.first_fill_date) AS filled
FROM {nbrx_journey} j LEFT JOIN ndc_products p ON j.ndc_cd = p.ndc
GROUP BY 1, 2
