-- Root order and depth of every order's return chain.
WITH RECURSIVE nodes AS (
  SELECT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente,
         min(CASE WHEN codpedidodevolucao IS NOT NULL AND tipopedidodevolucao IS NOT NULL
                  THEN {'p': codpedidodevolucao, 't': rtrim(tipopedidodevolucao)} END) AS ref
  FROM pedidoc GROUP BY codempresa, rtrim(tipopedido), codpedido, codcliente),
edges AS (
  SELECT n.codempresa, n.codcliente, n.codpedido AS cp, n.tipopedido AS ct, n.ref,
         EXISTS (SELECT 1 FROM nodes m WHERE m.codempresa = n.codempresa AND m.codcliente = n.codcliente
                 AND m.codpedido = n.ref.p AND m.tipopedido = n.ref.t) AS found
  FROM nodes n),
walk AS (
  SELECT codempresa, tipopedido, codpedido, codcliente, codpedido AS cp, tipopedido AS ct, 0 AS depth,
         [{'p': codpedido, 't': tipopedido}] AS visited
  FROM nodes
  UNION ALL
  SELECT w.codempresa, w.tipopedido, w.codpedido, w.codcliente, e.ref.p, e.ref.t, w.depth + 1,
         list_append(w.visited, {'p': e.ref.p, 't': e.ref.t})
  FROM walk w JOIN edges e ON e.codempresa = w.codempresa AND e.codcliente = w.codcliente AND e.cp = w.cp AND e.ct = w.ct
  WHERE e.found AND NOT list_contains(w.visited, {'p': e.ref.p, 't': e.ref.t})),
last AS (
  SELECT *, row_number() OVER (PARTITION BY codempresa, tipopedido, codpedido, codcliente ORDER BY depth DESC) AS r FROM walk)
SELECT l.codempresa, l.tipopedido, l.codpedido, l.codcliente, l.cp AS root_codpedido, l.ct AS root_tipopedido,
       CAST(l.depth AS INTEGER) AS depth, coalesce(e.ref IS NOT NULL AND NOT e.found, false) AS dangling
FROM last l LEFT JOIN edges e ON e.codempresa = l.codempresa AND e.codcliente = l.codcliente AND e.cp = l.cp AND e.ct = l.ct
WHERE l.r = 1
