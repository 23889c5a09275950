-- Cash and bank entries with a NULL or unknown account.
WITH e AS (SELECT 'caixa' AS livro, contacx AS codigo, valormov FROM movimen
           UNION ALL SELECT 'banco', cc, valormov FROM moviban)
SELECT livro, codigo, CAST(count(*) AS BIGINT) AS linhas, CAST(sum(valormov) AS DECIMAL(38,4)) AS valor
FROM e WHERE codigo IS NULL OR rtrim(codigo) NOT IN (SELECT rtrim(contacx) FROM pcontas)
GROUP BY livro, codigo
