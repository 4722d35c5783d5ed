-- Rows, sales and amounts per tenant and ledger table.
WITH tenants AS (
    SELECT datname AS tenant FROM tenant_dbs WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-')
), ledger AS (
    SELECT tenant, 'venda' AS table_name, id AS idvenda, valor AS amount FROM venda
    UNION ALL SELECT tenant, 'vendamov', idvenda, subtotal FROM vendamov
    UNION ALL SELECT tenant, 'vendarec', idvenda, valor FROM vendarec
    UNION ALL SELECT tenant, 'vendaxml', idvenda, length(nfxml) FROM vendaxml
)
SELECT tenant, table_name, count(*) AS n_rows, count(DISTINCT idvenda) AS n_sales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25, 2)) AS control_total
FROM ledger JOIN tenants USING (tenant)
GROUP BY tenant, table_name
