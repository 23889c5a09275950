-- Order keys held by more than one header.
WITH h AS (SELECT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente, codoper, datapedido, datafatura, faturado,
                  totalpedido, codpedidodevolucao, tipopedidodevolucao FROM pedidoc)
SELECT codempresa, tipopedido, codpedido, codcliente, CAST(count(*) AS BIGINT) AS linhas,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM h h2 WHERE h2.codempresa = h.codempresa AND h2.tipopedido = h.tipopedido
                                    AND h2.codpedido = h.codpedido AND h2.codcliente = h.codcliente)) AS BIGINT) AS distintas
FROM h GROUP BY codempresa, tipopedido, codpedido, codcliente HAVING count(*) > 1
