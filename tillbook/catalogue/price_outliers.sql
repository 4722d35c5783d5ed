-- Lines priced far from their product's median.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), medians AS (
    SELECT tenant, codproduto, list(venda ORDER BY venda)[(count(*) + 1) // 2] AS median_price, count(*) AS n_lines
    FROM live WHERE venda > 0
    GROUP BY tenant, codproduto HAVING count(*) >= 5
)
SELECT idvenda, item, tenant, codproduto, venda AS price, median_price, n_lines
FROM live JOIN medians USING (tenant, codproduto)
WHERE venda > 0 AND (venda > 3 * median_price OR 3 * venda < median_price)
