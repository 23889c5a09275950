-- Group quantity and value per tax ID and order month, without Total rows.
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
  WHERE rtrim(pc.faturado) = 'S' AND pc.datapedido BETWEEN p.inicio AND p.fim AND (rtrim(op.mapavenda) = 'S' OR rtrim(op.devvenda) = 'S')  ),
lg AS (SELECT ln.*, coalesce(g.descricao, 'SEM GRUPO') AS grupo FROM ln LEFT JOIN gruprod g ON g.codgrupo = ln.codgrupo)
SELECT cgc, CAST(date_trunc('month', datapedido) AS DATE) AS mes, nomeempresa AS TEXTO_FILIAL, grupo AS TEXTO_GRUPO,
       CAST(round(sum(quantidade), 2) AS DECIMAL(38,2)) AS QUANTIDADE_GRUPO, CAST(round(sum(totalrateado), 2) AS DECIMAL(38,2)) AS VALOR_GRUPO
FROM lg GROUP BY cgc, CAST(date_trunc('month', datapedido) AS DATE), nomeempresa, grupo
