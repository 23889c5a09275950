-- Distinct invoiced headers with no settlement.
WITH h AS (SELECT DISTINCT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente, codoper, datapedido, datafatura,
                           faturado, totalpedido, codpedidodevolucao, tipopedidodevolucao
           FROM pedidoc WHERE rtrim(faturado) = 'S')
SELECT codempresa, tipopedido, codpedido, codcliente, datafatura, CAST(totalpedido AS DECIMAL(38,4)) AS totalpedido
FROM h WHERE NOT EXISTS (SELECT 1 FROM encefat e WHERE e.codempresa = h.codempresa AND rtrim(e.tipopedido) = h.tipopedido
                         AND e.codpedido = h.codpedido AND e.codcliente = h.codcliente)
