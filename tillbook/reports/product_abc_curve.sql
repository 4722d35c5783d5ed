-- Each tenant's products classed by their cumulative share of its revenue.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), products AS (
    SELECT tenant, codproduto,
           CAST(sum(subtotal) AS DECIMAL(25, 2)) AS revenue, CAST(sum(qtd) AS DECIMAL(25, 4)) AS quantity
    FROM live GROUP BY ALL HAVING sum(subtotal) > 0
), ranked AS (
    SELECT *, row_number() OVER by_revenue AS revenue_rank, sum(revenue) OVER by_revenue AS so_far,
           sum(revenue) OVER (PARTITION BY tenant) AS overall
    FROM products
    WINDOW by_revenue AS (PARTITION BY tenant ORDER BY revenue DESC, codproduto)
)
SELECT tenant, codproduto, revenue, quantity, revenue_rank,
       CAST(so_far AS DOUBLE) / CAST(overall AS DOUBLE) AS cumulative_share,
       CASE WHEN so_far - revenue < overall * 0.80 THEN 'A'
            WHEN so_far - revenue < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
