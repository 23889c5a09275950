WITH contas AS (SELECT DISTINCT rtrim(contacx, ' ') AS conta FROM pcontas),
chaves AS (SELECT DISTINCT codempresa, rtrim(tipopedido, ' ') AS tipo, codpedido, codcliente FROM pedidoc),
agendas AS (SELECT codigo, conta FROM cartcon LEFT JOIN contas ON conta = rtrim(contacxaretencao, ' ')),
marcadas AS (
  SELECT 'pedidoc' AS tabela, CASE
    WHEN codempresa NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN codoper IS NULL OR codoper NOT IN (SELECT codoper FROM cdoperc) THEN 'operacao' ELSE 'ok' END AS motivo
  FROM pedidoc
  UNION ALL
  SELECT 'pedidoi', CASE
    WHEN i.codempresa NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN c.codpedido IS NULL THEN 'pedido'
    WHEN codprod IS NULL OR codprod NOT IN (SELECT codprod FROM produto) THEN 'produto' ELSE 'ok' END
  FROM pedidoi i LEFT JOIN chaves c
    ON (c.codempresa, c.tipo, c.codpedido, c.codcliente) = (i.codempresa, rtrim(i.tipopedido, ' '), i.codpedido, i.codcliente)
  UNION ALL
  SELECT 'encefat', CASE
    WHEN e.codempresa NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN c.codpedido IS NULL THEN 'pedido' ELSE 'ok' END
  FROM encefat e LEFT JOIN chaves c
    ON (c.codempresa, c.tipo, c.codpedido, c.codcliente) = (e.codempresa, rtrim(e.tipopedido, ' '), e.codpedido, e.codcliente)
  UNION ALL
  SELECT 'docurec', CASE
    WHEN codempresa NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN codvinculo IS NULL THEN 'ok'
    WHEN a.codigo IS NULL THEN 'acordo'
    WHEN a.conta IS NULL THEN 'conta' ELSE 'ok' END
  FROM docurec LEFT JOIN agendas a ON a.codigo = codvinculo
  UNION ALL
  SELECT 'movimen', CASE
    WHEN codempresa NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN contacx IS NULL OR rtrim(contacx, ' ') NOT IN (SELECT conta FROM contas) THEN 'conta' ELSE 'ok' END
  FROM movimen
  UNION ALL
  SELECT 'moviban', CASE
    WHEN codempresaorigem NOT IN (SELECT codempresa FROM filiais) THEN 'filial'
    WHEN cc IS NULL OR rtrim(cc, ' ') NOT IN (SELECT conta FROM contas) THEN 'conta' ELSE 'ok' END
  FROM moviban
)
SELECT tabela, motivo, count(*) AS linhas FROM marcadas GROUP BY ALL
