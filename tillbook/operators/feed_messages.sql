-- Every delivery on both feeds.
WITH responses AS (
    SELECT DISTINCT 'pegaXML' AS feed, * FROM responses_xml
    UNION ALL
    SELECT DISTINCT 'pegaXMLTratados', * FROM responses_tratados
), messages AS (
    SELECT feed, remote_id, poll_seq, polled_at,
           CAST(generate_subscripts(dados, 1) AS INTEGER) AS pos, unnest(dados) AS entry
    FROM responses
)
SELECT feed, remote_id, poll_seq, pos, polled_at,
       entry.id AS message_id, CAST(length(entry.nfce) AS INTEGER) AS payload_chars
FROM messages
