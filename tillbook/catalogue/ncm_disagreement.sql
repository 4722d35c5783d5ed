-- Products whose goods class departs from the tenants' consensus for their barcode.
WITH classed AS (
    SELECT p.tenant, p.id, p.codproduto, min(i.ncm) AS ncm
    FROM produto p JOIN produtoimp i ON i.tenant = p.tenant AND i.idproduto = p.id
    WHERE regexp_full_match(p.codproduto, '[0-9]{13}')
    GROUP BY ALL HAVING count(DISTINCT i.ncm) = 1
), votes AS (
    SELECT codproduto, ncm, count(DISTINCT tenant) AS votes FROM classed GROUP BY ALL
)
SELECT c.*, v.ncm AS consensus_ncm, v.votes AS consensus_votes,
       (SELECT count(DISTINCT o.tenant) FROM classed o WHERE o.codproduto = c.codproduto) AS n_tenants
FROM classed c JOIN votes v ON v.codproduto = c.codproduto AND v.ncm <> c.ncm
WHERE v.votes >= 2
  AND NOT EXISTS (SELECT 1 FROM votes r WHERE r.codproduto = v.codproduto AND r.ncm <> v.ncm AND r.votes >= v.votes)
