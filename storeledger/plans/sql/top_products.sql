-- The 15 active products of the default tax ID with the highest quantity.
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
  WHERE rtrim(pc.faturado) = 'S' AND pc.datapedido BETWEEN p.inicio AND p.fim AND (rtrim(op.mapavenda) = 'S') AND rtrim(pr.ativo) = 'S' AND br.cgc = (SELECT cgc FROM tax)),
cand AS (
  SELECT cgc, nomeempresa AS TEXTO_NOMEEMPRESA, codprod, descricao,
         CAST(codprod AS VARCHAR) || ' - ' || descricao AS TEXTO_PRODUTO,
         CAST(round(sum(quantidade), 2) AS DECIMAL(38,2)) AS QUANTIDADE_VENDIDA,
         CAST(round(sum(totalrateado), 2) AS DECIMAL(38,2)) AS VALOR_VENDA
  FROM ln GROUP BY cgc, nomeempresa, codprod, descricao)
SELECT CAST(row_number() OVER (ORDER BY QUANTIDADE_VENDIDA DESC NULLS LAST, codprod, TEXTO_NOMEEMPRESA) AS INTEGER) AS RANK, TEXTO_NOMEEMPRESA, codprod, TEXTO_PRODUTO, QUANTIDADE_VENDIDA, VALOR_VENDA
FROM cand ORDER BY QUANTIDADE_VENDIDA DESC NULLS LAST, codprod, TEXTO_NOMEEMPRESA LIMIT 15
