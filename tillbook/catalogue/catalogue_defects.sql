-- The catalogue's faults with each product's revenue.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), profiled AS (
    SELECT p.tenant, p.id, p.codproduto, i.* EXCLUDE (tenant)
    FROM produto p LEFT JOIN produtoimp i ON i.tenant = p.tenant AND i.idproduto = p.id
), defects AS (
    SELECT tenant, id, 'no_code' AS defect, codproduto FROM produto WHERE codproduto IS NULL OR codproduto = ''
    UNION
    SELECT tenant, id, 'duplicate_code', codproduto FROM produto WHERE codproduto <> ''
    QUALIFY count(*) OVER (PARTITION BY tenant, codproduto) > 1
    UNION
    SELECT tenant, id, 'no_profile', codproduto FROM profiled WHERE idproduto IS NULL
    UNION
    SELECT tenant, id, 'several_profiles', codproduto FROM profiled GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT tenant, id, 'missing_rate', codproduto FROM profiled
    WHERE idproduto IS NOT NULL AND aliquotaicms + aliquotapis + aliquotacofins IS NULL
    UNION
    SELECT tenant, id, 'bad_ncm', codproduto FROM profiled
    WHERE idproduto IS NOT NULL AND NOT regexp_full_match(coalesce(ncm, ''), '[0-9]{8}')
)
SELECT d.*, CAST(coalesce(sum(l.subtotal), 0) AS DECIMAL(25, 2)) AS revenue
FROM defects d LEFT JOIN live l ON l.tenant = d.tenant AND l.codproduto = d.codproduto
GROUP BY ALL
