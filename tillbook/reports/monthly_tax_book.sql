-- Each company's month by operation code, tax situation and ICMS rate.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
)
SELECT tenant, idempresa, strftime(data, '%Y-%m') AS month, cfop, sticms, stpiscofins, aliicms,
       count(*) AS n_lines, count(DISTINCT idvenda) AS n_sales, CAST(sum(subtotal) AS DECIMAL(25, 2)) AS amount,
       CAST(round(sum(vlricms), 2) AS DECIMAL(25, 2)) AS icms,
       CAST(round(sum(vlrpis), 2) AS DECIMAL(25, 2)) AS pis,
       CAST(round(sum(vlrcofins), 2) AS DECIMAL(25, 2)) AS cofins
FROM live
GROUP BY ALL
