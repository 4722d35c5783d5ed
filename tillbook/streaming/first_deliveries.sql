-- The earliest delivery of each company's distinct payloads.
WITH responses AS (
    SELECT DISTINCT 'pegaXML' AS feed, * FROM responses_xml
    UNION ALL
    SELECT DISTINCT 'pegaXMLTratados', * FROM responses_tratados
), messages AS (
    SELECT feed, remote_id, poll_seq, polled_at,
           CAST(generate_subscripts(dados, 1) AS INTEGER) AS pos, unnest(dados) AS entry
    FROM responses
)
SELECT remote_id, sha256(entry.nfce) AS payload_sha256, feed, poll_seq, pos, entry.id AS message_id
FROM messages WHERE entry.nfce IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY remote_id, entry.nfce ORDER BY poll_seq, feed <> 'pegaXML', pos) = 1
