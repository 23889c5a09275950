-- Groups of the default tax ID without Total rows, ranked by value.
WITH gr AS (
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
  WHERE rtrim(pc.faturado) = 'S' AND pc.datapedido BETWEEN p.inicio AND p.fim AND (rtrim(op.mapavenda) = 'S' OR rtrim(op.devvenda) = 'S')  AND br.cgc = (SELECT cgc FROM tax)),
lg AS (SELECT ln.*, coalesce(g.descricao, 'SEM GRUPO') AS grupo FROM ln LEFT JOIN gruprod g ON g.codgrupo = ln.codgrupo),
res AS (
  SELECT cgc, nomeempresa AS TEXTO_FILIAL, grupo AS TEXTO_GRUPO, sum(quantidade) AS q, sum(totalrateado) AS v FROM lg GROUP BY cgc, nomeempresa, grupo
  UNION ALL
  SELECT cgc, nomeempresa, 'Total', sum(quantidade), sum(totalrateado) FROM lg GROUP BY cgc, nomeempresa)
SELECT TEXTO_FILIAL, CAST((SELECT inicio FROM p) AS VARCHAR) AS DATA_DATAINICIAL, CAST((SELECT fim FROM p) AS VARCHAR) AS DATA_DATAFINAL,
       TEXTO_GRUPO, CAST(round(q, 2) AS DECIMAL(38,2)) AS QUANTIDADE_GRUPO, CAST(round(v, 2) AS DECIMAL(38,2)) AS VALOR_GRUPO
FROM res)

SELECT TEXTO_FILIAL, CAST(row_number() OVER (PARTITION BY TEXTO_FILIAL ORDER BY VALOR_GRUPO DESC NULLS LAST, TEXTO_GRUPO) AS INTEGER) AS RANK,
       TEXTO_GRUPO, QUANTIDADE_GRUPO, VALOR_GRUPO, CASE WHEN QUANTIDADE_GRUPO IS NULL THEN NULL ELSE format('{:,.2f}', QUANTIDADE_GRUPO) || ' Kg' END AS kg_text
FROM gr WHERE TEXTO_GRUPO <> 'Total'
