-- Pairs of products that are bought together, by pairing up every basket.
WITH live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), members AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, codproduto) AS n_code,
           count(DISTINCT idvenda) OVER (PARTITION BY tenant) AS n_tenant
    FROM (SELECT DISTINCT tenant, idvenda, codproduto FROM live)
)
SELECT a.tenant, a.codproduto AS antecedent, b.codproduto AS consequent, count(*) AS n_baskets,
       count(*) / a.n_code AS confidence, count(*) / a.n_code / (b.n_code / a.n_tenant) AS lift
FROM members a JOIN members b ON a.idvenda = b.idvenda AND a.codproduto <> b.codproduto
GROUP BY a.tenant, a.codproduto, b.codproduto, a.n_code, b.n_code, a.n_tenant HAVING count(*) >= 5
