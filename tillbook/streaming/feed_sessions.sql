-- Each company's stretches of feed activity.
WITH responses AS (
    SELECT DISTINCT 'pegaXML' AS feed, * FROM responses_xml
    UNION ALL
    SELECT DISTINCT 'pegaXMLTratados', * FROM responses_tratados
), events AS (
    SELECT remote_id, polled_at, len(dados) AS n,
           polled_at > lag(polled_at) OVER (PARTITION BY remote_id ORDER BY polled_at) + INTERVAL 30 MINUTE AS is_start
    FROM responses WHERE len(dados) > 0
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY remote_id ORDER BY polled_at) AS session_no FROM events
)
SELECT remote_id, min(polled_at) AS session_start, max(polled_at) AS last_seen, count(*) AS n_responses,
       CAST(sum(n) AS BIGINT) AS n_messages, CAST(max(n) AS INTEGER) AS largest_response
FROM numbered
GROUP BY remote_id, session_no
