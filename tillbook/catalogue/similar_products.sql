-- Pairs of a tenant's products with near-equal descriptions, by comparing every pair.
WITH described AS (
    SELECT tenant, id, list_distinct(
        regexp_extract_all(translate(upper(descricao), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'), '[A-Z0-9]+')
    ) AS words
    FROM produto
), pairs AS (
    SELECT a.tenant, a.id AS id_a, b.id AS id_b,
           len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
    FROM described a JOIN described b ON a.tenant = b.tenant AND a.id < b.id
    WHERE len(a.words) >= 3 AND len(b.words) >= 3
)
SELECT * FROM pairs WHERE similarity >= 0.75
