-- Each till's day.
WITH paid AS (
    SELECT v.tenant, v.idempresa, v.caixa, v.numccf, r.* EXCLUDE (tenant),
           count(*) OVER (PARTITION BY r.idvenda, r.data) AS n_payments
    FROM vendarec r JOIN venda v ON v.id = r.idvenda
    WHERE NOT v.cancelado
)
SELECT tenant, idempresa, caixa, data AS sale_date,
       count(DISTINCT idvenda) AS n_sales, count(DISTINCT idvenda) FILTER (n_payments > 1) AS n_split,
       min(numccf) AS first_number, max(numccf) AS last_number, min(hora) AS opened, max(hora) AS closed,
       CAST(sum(if(idfinalizadora = 1, valor, 0)) AS DECIMAL(25, 2)) AS cash,
       CAST(sum(if(idfinalizadora = 1, 0, valor)) AS DECIMAL(25, 2)) AS non_cash
FROM paid
GROUP BY ALL
