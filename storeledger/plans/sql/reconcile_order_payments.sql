-- Invoiced orders whose settlements and credits do not add up to their total.
WITH pedidos AS (
  SELECT p.codempresa, rtrim(p.tipopedido, ' ') AS tipopedido, p.codpedido, p.codcliente, max(coalesce(p.totalpedido, 0)) AS total
  FROM pedidoc p
  WHERE rtrim(p.faturado, ' ') = 'S'
    AND p.codoper IN (SELECT codoper FROM cdoperc WHERE rtrim(mapavenda, ' ') = 'S' OR rtrim(devvenda, ' ') = 'S')
  GROUP BY ALL
), somas AS (
  SELECT o.*,
    coalesce((
      SELECT sum(coalesce(vlrdinheiro, 0) - coalesce(vlrtroco, 0) + coalesce(vlrcheque, 0) + coalesce(vlrchpredatado, 0)
        + coalesce(vlrreceber, 0) + coalesce(vlrcartao, 0) + coalesce(vlrconvenio, 0))
      FROM encefat e
      WHERE e.codempresa = o.codempresa AND rtrim(e.tipopedido, ' ') = o.tipopedido
        AND e.codpedido = o.codpedido AND e.codcliente = o.codcliente), 0) AS pago,
    coalesce((
      SELECT sum(c.valormovimento)
      FROM creditos c
      WHERE rtrim(c.tiporegistro, ' ') = 'M' AND c.documentobaixa = o.codpedido AND c.codcliente = o.codcliente
        AND CASE rtrim(c.tipodocumentobaixa, ' ') WHEN 'OS' THEN '65' ELSE rtrim(c.tipodocumentobaixa, ' ') END = o.tipopedido
        AND (o.codempresa, o.tipopedido, o.codpedido, o.codcliente, c.datamovimento) IN (
          SELECT (codempresa, rtrim(tipopedido, ' '), codpedido, codcliente, dt_movimento) FROM encefat)), 0) AS credito
  FROM pedidos o
), exatos AS (
  SELECT codempresa, tipopedido, codpedido, codcliente, round(total, 2)::DECIMAL(38,2) AS total,
    round(pago, 2)::DECIMAL(38,2) AS pago, round(credito, 2)::DECIMAL(38,2) AS credito
  FROM somas
)
SELECT *, pago + credito - total AS diferenca FROM exatos WHERE pago + credito <> total
