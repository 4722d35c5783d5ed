-- Products linked by any chain of equal barcodes or descriptions.
WITH RECURSIVE products AS (
    SELECT tenant, id, codproduto, row_number() OVER (ORDER BY tenant, id) AS n,
           regexp_extract_all(translate(upper(descricao), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'), '[A-Z0-9]+') AS words
    FROM produto
), marks AS (
    SELECT n, codproduto AS mark FROM products WHERE regexp_full_match(codproduto, '[0-9]{13}')
    UNION ALL
    SELECT n, array_to_string(words, ' ') FROM products WHERE len(words) >= 3
), links AS (
    SELECT DISTINCT a.n AS a, b.n AS b FROM marks a JOIN marks b USING (mark)
), reached(origin, n) AS (
    SELECT n, n FROM products
    UNION
    SELECT origin, b FROM reached JOIN links ON a = n AND b > origin
), masters AS (
    SELECT n, min(origin) AS master FROM reached GROUP BY n
)
SELECT p.tenant, p.id, m.tenant AS master_tenant, m.id AS master_id,
       count(*) OVER (PARTITION BY master) AS cluster_size,
       count(DISTINCT p.tenant) OVER (PARTITION BY master) AS n_tenants
FROM products p JOIN masters USING (n) JOIN products m ON m.n = master
