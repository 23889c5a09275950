-- Net sales total per tax ID, branch and operation type over the whole order history.
WITH p AS (
  SELECT least(min(datapedido), min(datafatura)) AS inicio, greatest(max(datapedido), max(datafatura)) AS fim
  FROM pedidoc),
tax AS (
  SELECT rtrim(cgc) AS cgc FROM filiais WHERE cgc IS NOT NULL ORDER BY codempresa LIMIT 1),
br AS (
  SELECT codempresa, nomeempresa, rtrim(cgc) AS cgc FROM filiais WHERE cgc IS NOT NULL),
ops AS (
  SELECT codoper, CASE WHEN rtrim(devvenda) = 'S' THEN -1 ELSE 1 END AS sinal,
         coalesce(rtrim(transfentrefiliais) = '1', false) AS transf
  FROM cdoperc WHERE rtrim(mapavenda) = 'S' OR rtrim(devvenda) = 'S'),
o AS (
  SELECT pc.codempresa, rtrim(pc.tipopedido) AS tipopedido, pc.codpedido, pc.codcliente, pc.datafatura,
         pc.totalpedido, pc.codoper, br.nomeempresa, br.cgc, ops.sinal, ops.transf
  FROM pedidoc pc JOIN br ON pc.codempresa = br.codempresa JOIN ops ON pc.codoper = ops.codoper, p
  WHERE rtrim(pc.faturado) = 'S' AND pc.datafatura BETWEEN p.inicio AND p.fim ),
cr AS (
  SELECT documentobaixa, datamovimento, tipodocumentobaixa, codcliente, codempresa, sum(valormovimento) AS vcred
  FROM creditos WHERE rtrim(tiporegistro) = 'M'
  GROUP BY documentobaixa, datamovimento, tipodocumentobaixa, codcliente, codempresa),
rws AS (
  SELECT o.*, e.dt_movimento, e.vlrdinheiro, e.vlrtroco, e.vlrcheque, e.vlrchpredatado, e.vlrreceber,
         e.vlrcartao, e.vlrconvenio, cr.vcred , o.codoper AS codoper_
  FROM o
  JOIN encefat e ON e.codempresa = o.codempresa AND rtrim(e.tipopedido) = o.tipopedido
                AND e.codpedido = o.codpedido AND e.codcliente = o.codcliente
  LEFT JOIN cr ON cr.documentobaixa = e.codpedido AND cr.datamovimento = e.dt_movimento AND cr.codcliente = e.codcliente
              AND CASE WHEN rtrim(cr.tipodocumentobaixa) = 'OS' THEN '65' ELSE rtrim(cr.tipodocumentobaixa) END = o.tipopedido)
SELECT r.cgc, r.nomeempresa AS TEXTO_FILIAL, r.codoper_ AS codoper, c.descricao AS operacao, CAST(count(*) AS BIGINT) AS linhas,
       CAST(round(sum(r.sinal * round(r.totalpedido, 2)), 2) AS DECIMAL(38,2)) AS valor
FROM rws r LEFT JOIN cdoperc c ON c.codoper = r.codoper_
GROUP BY r.cgc, r.nomeempresa, r.codoper_, c.descricao
