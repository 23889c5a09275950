-- Customers of each first-purchase month who buy again in later months, and what they spend.
WITH buys AS (
  SELECT rtrim(f.cgc) AS cgc, o.codcliente, date_trunc('month', o.datapedido)::DATE AS mes, round(o.totalpedido, 2) AS total
  FROM pedidoc o JOIN filiais f USING (codempresa) JOIN cdoperc p USING (codoper)
  WHERE rtrim(o.faturado) = 'S' AND f.cgc IS NOT NULL AND rtrim(p.mapavenda) = 'S'
    AND coalesce(rtrim(p.devvenda), '') <> 'S' AND coalesce(rtrim(p.transfentrefiliais), '') <> '1'),
starts AS (SELECT cgc, codcliente, min(mes) AS coorte FROM buys GROUP BY ALL),
cells AS (
  SELECT cgc, coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses,
         count(DISTINCT codcliente) AS clientes, CAST(sum(total) AS DECIMAL(38,2)) AS valor
  FROM buys JOIN starts USING (cgc, codcliente) GROUP BY ALL)
SELECT c.cgc, c.coorte, c.meses, c.clientes, c.clientes / z.clientes AS retencao, c.valor
FROM cells c JOIN cells z ON z.cgc = c.cgc AND z.coorte = c.coorte AND z.meses = 0
