-- Brand type of each product code.
SELECT ndc, mkted_prod_typ_cd,
       CASE mkted_prod_typ_cd WHEN 'T' THEN 'BRAND' WHEN 'G' THEN 'GENERIC'
                              WHEN 'B' THEN 'BRANDED GENERIC' END AS brand_type
FROM ndc_products
