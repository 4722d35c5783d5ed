-- For every company, the first missing link between it and its feeds.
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
), companies AS (
    SELECT e.tenant, e.id AS idempresa, r.empresa.id AS remote_id,
           count(m.pos) AS n_messages, max(m.polled_at) AS last_message_at
    FROM empresa e
    LEFT JOIN remote_companies r ON r.cnpj = e.cnpj
    LEFT JOIN messages m ON m.remote_id = r.empresa.id
    GROUP BY 1, 2, 3
)
SELECT tenant, idempresa,
       CASE WHEN tenant NOT IN (SELECT tenant FROM tenants) THEN 'not_tenant'
            WHEN NOT EXISTS (
                SELECT 1 FROM configcaixa t
                WHERE t.tenant = c.tenant AND t.idempresa = c.idempresa AND t.equipamento = 3
            ) THEN 'no_terminal'
            WHEN remote_id IS NULL THEN 'no_remote_id'
            WHEN n_messages = 0 THEN 'no_messages'
            ELSE 'loading' END AS state,
       remote_id, n_messages, last_message_at
FROM companies c
