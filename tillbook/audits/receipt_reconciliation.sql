-- Live sales whose lines or payments do not add up to their header.
WITH sums AS (
    SELECT v.*,
           (SELECT coalesce(sum(m.subtotal), 0) FROM vendamov m WHERE m.idvenda = v.id AND NOT m.cancelado) AS sold,
           (SELECT coalesce(sum(r.valor), 0) FROM vendarec r WHERE r.idvenda = v.id) AS received
    FROM venda v WHERE NOT v.cancelado
)
SELECT id AS idvenda, tenant, idempresa,
       CAST(sold AS DECIMAL(25, 2)) AS line_total, CAST(received AS DECIMAL(25, 2)) AS paid,
       CAST(subtotal - sold AS DECIMAL(25, 2)) AS line_gap, CAST(valor - received AS DECIMAL(25, 2)) AS payment_gap
FROM sums
WHERE subtotal IS DISTINCT FROM sold OR valor IS DISTINCT FROM received
