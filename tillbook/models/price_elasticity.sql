-- Per product, the least-squares line of log quantity on log price.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), fits AS (
    SELECT tenant, codproduto, count(*) AS n_lines,
           regr_slope(ln(qtd), ln(venda)) AS slope, regr_intercept(ln(qtd), ln(venda)) AS height
    FROM live WHERE qtd > 0 AND venda > 0
    GROUP BY ALL HAVING count(*) >= 10 AND max(venda) >= 1.05 * min(venda)
)
SELECT tenant, codproduto, n_lines,
       if(abs(slope) < 1e-9, 0, slope) AS elasticity, if(abs(height) < 1e-9, 0, height) AS intercept
FROM fits
