WITH periodo AS (
  SELECT min(least(datapedido, coalesce(datafatura, datapedido))) AS inicio,
         max(greatest(datapedido, coalesce(datafatura, datapedido))) AS fim
  FROM pedidoc
), itens AS (
  SELECT DISTINCT rtrim(f.cgc, ' ') AS cgc, p.codempresa, rtrim(p.tipopedido, ' ') AS tipo, p.codpedido, p.codcliente, i.codprod
  FROM pedidoc p
  JOIN periodo ON p.datapedido BETWEEN inicio AND fim
  JOIN filiais f ON f.codempresa = p.codempresa AND f.cgc IS NOT NULL
  JOIN cdoperc o ON o.codoper = p.codoper AND rtrim(o.mapavenda, ' ') = 'S'
  JOIN pedidoi i ON i.codempresa = p.codempresa AND rtrim(i.tipopedido, ' ') = rtrim(p.tipopedido, ' ')
    AND i.codpedido = p.codpedido AND i.codcliente = p.codcliente
  JOIN produto d ON d.codprod = i.codprod AND rtrim(d.ativo, ' ') = 'S'
  WHERE rtrim(p.faturado, ' ') = 'S'
), pedidos AS (
  SELECT cgc, count(DISTINCT (codempresa, tipo, codpedido, codcliente)) AS pedidos FROM itens GROUP BY cgc
), produtos AS (
  SELECT cgc, codprod, count(*) AS vezes FROM itens GROUP BY cgc, codprod
), pares AS (
  SELECT a.cgc, a.codprod AS codprod_a, b.codprod AS codprod_b, count(*) AS juntos
  FROM itens a
  JOIN itens b ON a.codempresa = b.codempresa AND a.tipo = b.tipo AND a.codpedido = b.codpedido
    AND a.codcliente = b.codcliente AND a.codprod < b.codprod
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT cgc, codprod_a, codprod_b, juntos, a.vezes AS pedidos_a, b.vezes AS pedidos_b, pedidos,
  juntos::DOUBLE * pedidos / (a.vezes * b.vezes) AS lift
FROM pares
JOIN pedidos USING (cgc)
JOIN produtos a USING (cgc)
JOIN produtos b USING (cgc)
WHERE a.codprod = codprod_a AND b.codprod = codprod_b
