-- Archived sales with a faulty access key.
WITH keys AS (
    SELECT x.idvenda, x.chave, v.caixa, v.numccf, e.cnpj,
           list_sum([TRY_CAST(x.chave[44 - i] AS INTEGER) * (2 + (i - 1) % 8) FOR i IN range(1, 44)]) % 11 AS remainder
    FROM vendaxml x
    JOIN venda v ON v.id = x.idvenda
    LEFT JOIN empresa e ON e.tenant = v.tenant AND e.id = v.idempresa
    WHERE x.status <> '102'
), checked AS (
    SELECT idvenda, chave,
           CASE WHEN chave IS NULL OR NOT regexp_full_match(chave, '[0-9]{44}') THEN 'bad_format'
                WHEN TRY_CAST(chave[44] AS INTEGER) <> if(remainder < 2, 0, 11 - remainder) THEN 'bad_check_digit'
                WHEN chave[23:25] <> caixa OR TRY_CAST(chave[26:34] AS BIGINT) <> numccf THEN 'wrong_number'
                WHEN chave[7:20] <> regexp_replace(cnpj, '[^0-9]', '', 'g') THEN 'wrong_issuer' END AS problem
    FROM keys
)
SELECT * FROM checked WHERE problem IS NOT NULL
