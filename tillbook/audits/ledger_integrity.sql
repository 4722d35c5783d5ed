-- Sales that are only partly in the ledger, or whose tables contradict each other.
WITH problems AS (
    SELECT idvenda, 'no_header' AS problem
    FROM (SELECT idvenda FROM vendamov UNION SELECT idvenda FROM vendarec UNION SELECT idvenda FROM vendaxml)
    WHERE idvenda NOT IN (SELECT id FROM venda)
    UNION ALL
    SELECT id, 'live_without_lines' FROM venda WHERE NOT cancelado AND id NOT IN (SELECT idvenda FROM vendamov)
    UNION ALL
    SELECT id, 'live_without_payments' FROM venda WHERE NOT cancelado AND id NOT IN (SELECT idvenda FROM vendarec)
    UNION ALL
    SELECT id, 'cancelled_with_payments' FROM venda WHERE cancelado AND id IN (SELECT idvenda FROM vendarec)
    UNION ALL
    SELECT id, 'archive_disagrees' FROM venda JOIN vendaxml ON idvenda = id WHERE cancelado <> (status = '102')
)
SELECT idvenda, problem,
       (SELECT count(*) FROM vendamov m WHERE m.idvenda = p.idvenda) AS n_lines,
       (SELECT count(*) FROM vendarec r WHERE r.idvenda = p.idvenda) AS n_payments
FROM problems p
