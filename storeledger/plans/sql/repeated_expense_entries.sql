-- Expenses of one branch, account and amount booked again within three days.
WITH lancamentos AS (
  SELECT codempresa, rtrim(contacx, ' ') AS contacx, dt_movimento AS data, valormov AS valor, lancavulso, 1 AS caixa FROM movimen
  UNION ALL
  SELECT codempresaorigem, rtrim(cc, ' '), datamov, valormov, lancavulso, 0 FROM moviban
  WHERE rtrim(cc, ' ') NOT IN ('0205004', '0205005')
), contados AS (
  SELECT * FROM lancamentos
  WHERE rtrim(lancavulso, ' ') = 'S' AND valor > 0 AND contacx IN (
    SELECT rtrim(contacx, ' ') FROM pcontas WHERE rtrim(dc, ' ') = 'D' AND rtrim(confrelgeralsaldo, ' ') = 'S')
), marcados AS (
  SELECT *, CASE WHEN data - lag(data) OVER serie <= 3 THEN 0 ELSE 1 END AS inicia
  FROM contados WINDOW serie AS (PARTITION BY codempresa, contacx, valor ORDER BY data)
), series AS (
  SELECT *, sum(inicia) OVER (PARTITION BY codempresa, contacx, valor ORDER BY data, inicia DESC ROWS UNBOUNDED PRECEDING) AS serie
  FROM marcados
)
SELECT codempresa, contacx, valor, min(data) AS inicio, max(data) AS fim, sum(caixa) AS caixa, sum(1 - caixa) AS banco,
  valor * (count(*) - 1) AS excesso
FROM series GROUP BY codempresa, contacx, valor, serie HAVING count(*) > 1
