-- Order headers with a NULL or unknown operation.
SELECT codempresa, codoper, CAST(count(*) AS BIGINT) AS linhas, CAST(sum(totalpedido) AS DECIMAL(38,4)) AS valor
FROM pedidoc WHERE codoper IS NULL OR codoper NOT IN (SELECT codoper FROM cdoperc)
GROUP BY codempresa, codoper
