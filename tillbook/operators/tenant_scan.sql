-- What each tenant database holds.
WITH tenants AS (
    SELECT datname AS tenant FROM tenant_dbs WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-')
)
SELECT tenant,
       (SELECT count(*) FROM empresa e WHERE e.tenant = t.tenant) AS n_companies,
       (SELECT count(*) FROM produto p WHERE p.tenant = t.tenant) AS n_products,
       (SELECT count(*) FROM venda v WHERE v.tenant = t.tenant) AS n_headers,
       (SELECT max(data) FROM venda v WHERE v.tenant = t.tenant) AS last_sale_at
FROM tenants t
