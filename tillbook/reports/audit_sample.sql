-- The sales that the points 250, 750, 1250 and so on fall on.
WITH running AS (
    SELECT id AS idvenda, tenant, idempresa, valor,
           CAST(sum(valor) OVER (PARTITION BY tenant, idempresa ORDER BY numccf, id) AS DECIMAL(25, 2)) AS running_total
    FROM venda WHERE NOT cancelado AND valor > 0
)
SELECT *, (CAST(running_total * 100 AS BIGINT) + 25000) // 50000
          - (CAST((running_total - valor) * 100 AS BIGINT) + 25000) // 50000 AS hits
FROM running
WHERE hits > 0
