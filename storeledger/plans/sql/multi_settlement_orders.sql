-- Orders settled two or more times.
SELECT codempresa, rtrim(tipopedido) AS tipopedido, codpedido, codcliente, CAST(count(*) AS BIGINT) AS liquidacoes,
       min(dt_movimento) AS primeira, max(dt_movimento) AS ultima
FROM encefat GROUP BY codempresa, rtrim(tipopedido), codpedido, codcliente HAVING count(*) >= 2
