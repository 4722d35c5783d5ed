-- Margin after tax from product groups up to the grand total.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), costed AS (
    SELECT *, CAST(qtd AS DECIMAL(23, 4)) * compra AS line_cost,
           coalesce(vlricms, 0) + coalesce(vlrpis, 0) + coalesce(vlrcofins, 0) AS taxes
    FROM live
)
SELECT CASE grouping(tenant, idempresa, idgrupo)
           WHEN 0 THEN 'group' WHEN 1 THEN 'company' WHEN 3 THEN 'tenant' ELSE 'all' END AS level,
       tenant, idempresa, idgrupo, count(*) AS n_lines, count(*) - count(compra) AS n_uncosted,
       CAST(sum(subtotal) AS DECIMAL(25, 2)) AS revenue,
       CAST(round(coalesce(sum(line_cost), 0), 2) AS DECIMAL(25, 2)) AS cost,
       CAST(round(coalesce(sum(subtotal - line_cost - taxes), 0), 2) AS DECIMAL(25, 2)) AS margin
FROM costed
GROUP BY ROLLUP (tenant, idempresa, idgrupo) HAVING count(*) > 0
