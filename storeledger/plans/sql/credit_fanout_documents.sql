-- Settlements matched by two or more applied-credit groups.
WITH g AS (SELECT DISTINCT documentobaixa, datamovimento, tipodocumentobaixa, codcliente, codempresa FROM creditos WHERE rtrim(tiporegistro) = 'M'),
s AS (SELECT DISTINCT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente, dt_movimento FROM encefat)
SELECT s.codempresa, s.tipopedido, s.codpedido, s.codcliente, s.dt_movimento, CAST(count(*) AS BIGINT) AS grupos
FROM s JOIN g ON g.documentobaixa = s.codpedido AND g.datamovimento = s.dt_movimento AND g.codcliente = s.codcliente
 AND CASE WHEN rtrim(g.tipodocumentobaixa) = 'OS' THEN '65' ELSE rtrim(g.tipodocumentobaixa) END = s.tipopedido
GROUP BY s.codempresa, s.tipopedido, s.codpedido, s.codcliente, s.dt_movimento HAVING count(*) >= 2
