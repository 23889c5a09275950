-- The 20 products with most order lines per tax ID (exact counts).
WITH br AS (
  SELECT codempresa, nomeempresa, rtrim(cgc) AS cgc FROM filiais WHERE cgc IS NOT NULL),
c AS (
  SELECT br.cgc, pi.codprod, count(*) AS linhas
  FROM pedidoi pi
  JOIN pedidoc pc ON pi.codempresa = pc.codempresa AND rtrim(pi.tipopedido) = rtrim(pc.tipopedido)
                 AND pi.codpedido = pc.codpedido AND pi.codcliente = pc.codcliente
  JOIN br ON br.codempresa = pc.codempresa
  WHERE pi.codprod IN (SELECT codprod FROM produto)
  GROUP BY br.cgc, pi.codprod),
r AS (SELECT *, row_number() OVER (PARTITION BY cgc ORDER BY linhas DESC, codprod) AS n FROM c)
SELECT cgc, codprod, CAST(linhas AS BIGINT) AS linhas_est FROM r WHERE n <= 20
