-- Order lines whose header does not exist.
SELECT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(totalrateado) AS DECIMAL(38,4)) AS valor
FROM pedidoi i
WHERE NOT EXISTS (SELECT 1 FROM pedidoc c WHERE c.codempresa = i.codempresa AND rtrim(c.tipopedido) = rtrim(i.tipopedido)
                  AND c.codpedido = i.codpedido AND c.codcliente = i.codcliente)
GROUP BY codempresa, rtrim(tipopedido), codpedido, codcliente
