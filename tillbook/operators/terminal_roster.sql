-- The tenants' terminals that report through the feeds.
WITH tenants AS (
    SELECT datname AS tenant FROM tenant_dbs WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-')
)
SELECT c.tenant, e.id, e.cnpj, c.caixa, c.serial
FROM configcaixa c JOIN empresa e ON e.tenant = c.tenant AND e.id = c.idempresa
WHERE c.equipamento = 3 AND c.tenant IN (SELECT tenant FROM tenants)
