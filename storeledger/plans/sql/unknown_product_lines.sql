-- Order lines with a NULL or unknown product.
SELECT codempresa, codprod, CAST(count(*) AS BIGINT) AS linhas, CAST(sum(totalrateado) AS DECIMAL(38,4)) AS valor
FROM pedidoi WHERE codprod IS NULL OR codprod NOT IN (SELECT codprod FROM produto)
GROUP BY codempresa, codprod
