-- Product codes whose group is missing or not clean, with the claim rows affected.
SELECT p.ndc, p.product_group,
       CASE WHEN p.product_group IS NULL THEN 'NULL' ELSE 'CASE_OR_SPACE' END AS issue,
       upper(trim(p.product_group)) AS canonical_group,
       (SELECT count(*) FROM rx_claims c WHERE c.ndc_cd = p.ndc) AS claim_rows
FROM ndc_products p
WHERE p.product_group IS NULL OR p.product_group <> upper(trim(p.product_group))
