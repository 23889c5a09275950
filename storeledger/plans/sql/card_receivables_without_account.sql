-- Card receivables whose fee cannot be booked.
WITH r AS (
  SELECT d.codvinculo, d.valordesc,
         CASE WHEN c.codigo IS NULL THEN 'acordo'
              WHEN c.contacxaretencao IS NULL OR rtrim(c.contacxaretencao) NOT IN (SELECT rtrim(contacx) FROM pcontas) THEN 'conta' END AS motivo
  FROM docurec d LEFT JOIN cartcon c ON c.codigo = d.codvinculo
  WHERE d.codvinculo IS NOT NULL)
SELECT codvinculo, motivo, CAST(count(*) AS BIGINT) AS linhas, CAST(sum(valordesc) AS DECIMAL(38,4)) AS taxa
FROM r WHERE motivo IS NOT NULL GROUP BY codvinculo, motivo
