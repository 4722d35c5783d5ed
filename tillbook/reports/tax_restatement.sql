-- What today's tax rates would change in each company's stored months.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), sole_products AS (
    SELECT * FROM produto QUALIFY count(*) OVER (PARTITION BY tenant, codproduto) = 1
), sole_profiles AS (
    SELECT * FROM produtoimp QUALIFY count(*) OVER (PARTITION BY tenant, idproduto) = 1
), deltas AS (
    SELECT l.tenant, l.idempresa, l.data, CAST(l.subtotal AS DECIMAL(25, 2)) * 0.01 AS one_percent,
           if(aliquotaicms IS DISTINCT FROM aliicms, aliquotaicms * one_percent - coalesce(vlricms, 0), NULL) AS icms,
           if(aliquotapis IS DISTINCT FROM alipis, aliquotapis * one_percent - coalesce(vlrpis, 0), NULL) AS pis,
           if(aliquotacofins IS DISTINCT FROM alicofins, aliquotacofins * one_percent - coalesce(vlrcofins, 0), NULL)
               AS cofins
    FROM live l
    JOIN sole_products p ON p.tenant = l.tenant AND p.codproduto = l.codproduto
    JOIN sole_profiles i ON i.tenant = p.tenant AND i.idproduto = p.id
)
SELECT tenant, idempresa, strftime(data, '%Y-%m') AS month, count(*) AS n_lines,
       CAST(coalesce(sum(icms), 0) AS DECIMAL(36, 8)) AS icms_delta,
       CAST(coalesce(sum(pis), 0) AS DECIMAL(36, 8)) AS pis_delta,
       CAST(coalesce(sum(cofins), 0) AS DECIMAL(36, 8)) AS cofins_delta
FROM deltas WHERE coalesce(icms, pis, cofins) IS NOT NULL
GROUP BY ALL
