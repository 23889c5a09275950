-- Every order header left-matched to the orders it returns.
SELECT a.codempresa, a.tipopedido, a.codpedido, a.codcliente, CAST(a.totalpedido AS DECIMAL(38,4)) AS totalpedido,
       b.codpedido AS orig_codpedido, b.tipopedido AS orig_tipopedido, b.datapedido AS orig_datapedido,
       CAST(b.totalpedido AS DECIMAL(38,4)) AS orig_totalpedido
FROM pedidoc a LEFT JOIN pedidoc b
  ON b.codempresa = a.codempresa AND b.codcliente = a.codcliente
 AND b.codpedido = a.codpedidodevolucao AND rtrim(b.tipopedido) = rtrim(a.tipopedidodevolucao)
