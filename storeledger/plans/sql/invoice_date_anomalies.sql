-- Distinct order headers with contradictory invoice data, once per reason.
WITH h AS (SELECT DISTINCT * FROM pedidoc)
SELECT codempresa, tipopedido, codpedido, codcliente, datapedido, datafatura, faturado, 'sem_data' AS motivo
FROM h WHERE rtrim(faturado) = 'S' AND datafatura IS NULL
UNION ALL
SELECT codempresa, tipopedido, codpedido, codcliente, datapedido, datafatura, faturado, 'antes_do_pedido'
FROM h WHERE datafatura < datapedido
UNION ALL
SELECT codempresa, tipopedido, codpedido, codcliente, datapedido, datafatura, faturado, 'data_sem_fatura'
FROM h WHERE datafatura IS NOT NULL AND (faturado IS NULL OR rtrim(faturado) <> 'S')
