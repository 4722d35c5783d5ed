-- Each company's shelf-price periods per product.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), days AS (
    SELECT tenant, idempresa, codproduto, data, first(venda ORDER BY n DESC, venda DESC) AS price, sum(n) AS n
    FROM (SELECT tenant, idempresa, codproduto, data, venda, count(*) AS n FROM live GROUP BY ALL)
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, idempresa, codproduto ORDER BY data)
              - row_number() OVER (PARTITION BY tenant, idempresa, codproduto, price ORDER BY data) AS island
    FROM days
)
SELECT tenant, idempresa, codproduto, min(data) AS valid_from, max(data) AS last_sold, price,
       lag(price) OVER (PARTITION BY tenant, idempresa, codproduto ORDER BY min(data)) AS previous_price,
       CAST(sum(n) AS BIGINT) AS n_lines
FROM islands
GROUP BY tenant, idempresa, codproduto, price, island
