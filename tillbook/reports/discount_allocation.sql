-- Each receipt's discount spread over its lines by largest remainder.
WITH lines AS (
    SELECT m.idvenda, m.item, m.subtotal, CAST(v.desconto * 100 AS HUGEINT) AS cents,
           CAST(m.subtotal * 100 AS HUGEINT) AS weight
    FROM vendamov m JOIN venda v ON v.id = m.idvenda
    WHERE NOT m.cancelado AND NOT v.cancelado AND m.subtotal > 0 AND v.desconto > 0
), shares AS (
    SELECT *, cents * weight // sum(weight) OVER sale AS whole, cents * weight % sum(weight) OVER sale AS remainder
    FROM lines WINDOW sale AS (PARTITION BY idvenda)
), allocated AS (
    SELECT *, row_number() OVER (PARTITION BY idvenda ORDER BY remainder DESC, item) AS place,
           cents - sum(whole) OVER (PARTITION BY idvenda) AS spare
    FROM shares
)
SELECT idvenda, item, subtotal,
       CAST(CAST(whole + if(place <= spare, 1, 0) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(15, 2)) AS discount,
       subtotal - discount AS net
FROM allocated
