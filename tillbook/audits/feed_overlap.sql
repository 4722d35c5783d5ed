-- How much the two feeds repeat each other and themselves.
WITH responses AS (
    SELECT DISTINCT 'pegaXML' AS feed, * FROM responses_xml
    UNION ALL
    SELECT DISTINCT 'pegaXMLTratados', * FROM responses_tratados
), messages AS (
    SELECT feed, remote_id, poll_seq, polled_at,
           CAST(generate_subscripts(dados, 1) AS INTEGER) AS pos, unnest(dados) AS entry
    FROM responses
), payloads AS (
    SELECT remote_id, entry.nfce AS nfce, count(*) AS n,
           bool_or(feed = 'pegaXML') AS on_new, bool_or(feed = 'pegaXMLTratados') AS on_processed
    FROM messages WHERE entry.nfce IS NOT NULL
    GROUP BY 1, 2
)
SELECT remote_id, CAST(sum(n) AS BIGINT) AS n_deliveries,
       count(*) FILTER (NOT on_processed) AS only_xml,
       count(*) FILTER (NOT on_new) AS only_tratados,
       count(*) FILTER (on_new AND on_processed) AS in_both,
       CAST(sum(n * length(nfce)) - sum(length(nfce)) AS BIGINT) AS redundant_chars
FROM payloads
GROUP BY remote_id
