-- Products classed by their part in the sales value of their tax ID.
WITH p AS (
  SELECT least(min(datapedido), min(datafatura)) AS inicio, greatest(max(datapedido), max(datafatura)) AS fim
  FROM pedidoc),
tax AS (
  SELECT rtrim(cgc) AS cgc FROM filiais WHERE cgc IS NOT NULL ORDER BY codempresa LIMIT 1),
br AS (
  SELECT codempresa, nomeempresa, rtrim(cgc) AS cgc FROM filiais WHERE cgc IS NOT NULL),
ln AS (
  SELECT br.cgc, br.nomeempresa, pc.datapedido, pr.codprod, pr.descricao, pr.codgrupo, pr.ativo, pi.quantidade, pi.totalrateado
  FROM pedidoc pc
  JOIN br ON pc.codempresa = br.codempresa
  JOIN cdoperc op ON pc.codoper = op.codoper
  JOIN pedidoi pi ON pi.codempresa = pc.codempresa AND rtrim(pi.tipopedido) = rtrim(pc.tipopedido)
                 AND pi.codpedido = pc.codpedido AND pi.codcliente = pc.codcliente
  JOIN produto pr ON pr.codprod = pi.codprod, p
  WHERE rtrim(pc.faturado) = 'S' AND pc.datapedido BETWEEN p.inicio AND p.fim AND (rtrim(op.mapavenda) = 'S') AND rtrim(pr.ativo) = 'S' ),
cand AS (
  SELECT cgc, nomeempresa AS TEXTO_NOMEEMPRESA, codprod, descricao,
         CAST(codprod AS VARCHAR) || ' - ' || descricao AS TEXTO_PRODUTO,
         CAST(round(sum(quantidade), 2) AS DECIMAL(38,2)) AS QUANTIDADE_VENDIDA,
         CAST(round(sum(totalrateado), 2) AS DECIMAL(38,2)) AS VALOR_VENDA
  FROM ln GROUP BY cgc, nomeempresa, codprod, descricao),
vendas AS (
  SELECT cgc, codprod, sum(VALOR_VENDA)::DECIMAL(38,2) AS valor FROM cand GROUP BY cgc, codprod),
somas AS (
  SELECT *, greatest(coalesce(valor, 0), 0) AS ganho,
    row_number() OVER ordem AS posicao,
    sum(greatest(coalesce(valor, 0), 0)) OVER ordem AS ate,
    sum(greatest(coalesce(valor, 0), 0)) OVER (PARTITION BY cgc) AS total
  FROM vendas WINDOW ordem AS (PARTITION BY cgc ORDER BY valor DESC NULLS LAST, codprod ROWS UNBOUNDED PRECEDING))
SELECT cgc, codprod, valor, posicao, CASE WHEN total > 0 THEN ate::DOUBLE / total::DOUBLE END AS acumulado,
  CASE WHEN ganho = 0 THEN 'C' WHEN 100 * (ate - ganho) < 80 * total THEN 'A'
       WHEN 100 * (ate - ganho) < 95 * total THEN 'B' ELSE 'C' END AS classe
FROM somas
