-- Every delivery with each company that owns its feed.
WITH responses AS (
    SELECT DISTINCT 'pegaXML' AS feed, * FROM responses_xml
    UNION ALL
    SELECT DISTINCT 'pegaXMLTratados', * FROM responses_tratados
), messages AS (
    SELECT feed, remote_id, poll_seq, polled_at,
           CAST(generate_subscripts(dados, 1) AS INTEGER) AS pos, unnest(dados) AS entry
    FROM responses
), tenants AS (
    SELECT datname AS tenant FROM tenant_dbs WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-')
), owners AS (
    SELECT DISTINCT e.tenant, e.id AS idempresa, e.cnpj, r.empresa.id AS remote_id
    FROM configcaixa c
    JOIN empresa e ON e.tenant = c.tenant AND e.id = c.idempresa
    JOIN remote_companies r ON r.cnpj = e.cnpj
    WHERE c.equipamento = 3 AND c.tenant IN (SELECT tenant FROM tenants)
)
SELECT feed, remote_id, poll_seq, pos, tenant, idempresa, cnpj, entry.id AS message_id
FROM messages JOIN owners USING (remote_id)
