-- Frequent combinations of products, by intersecting the lists of their baskets.
WITH RECURSIVE live AS (
    SELECT m.* EXCLUDE (tenant), v.tenant, v.idempresa
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado
), tenants AS (
    SELECT tenant, greatest(5, count(DISTINCT idvenda) * 0.005) AS needed FROM live GROUP BY tenant
), singles AS (
    SELECT tenant, needed, codproduto, list(DISTINCT idvenda) AS sales
    FROM live JOIN tenants USING (tenant)
    GROUP BY ALL HAVING count(DISTINCT idvenda) >= needed
), bundles(tenant, codes, sales) AS (
    SELECT tenant, [codproduto], sales FROM singles
    UNION ALL
    SELECT b.tenant, list_append(b.codes, s.codproduto), list_intersect(b.sales, s.sales)
    FROM bundles b JOIN singles s ON s.tenant = b.tenant AND s.codproduto > b.codes[-1]
    WHERE len(list_intersect(b.sales, s.sales)) >= s.needed
)
SELECT tenant, array_to_string(b.codes, '|') AS codes, CAST(len(b.codes) AS INTEGER) AS n_codes, len(sales) AS n_baskets
FROM bundles b
WHERE len(b.codes) > 1
