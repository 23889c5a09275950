-- Applied credit per document, date, stored type, customer and branch.
SELECT documentobaixa, datamovimento, tipodocumentobaixa, codcliente, codempresa,
       CAST(sum(valormovimento) AS DECIMAL(38,4)) AS vcred, CAST(count(*) AS BIGINT) AS movimentos
FROM creditos WHERE rtrim(tiporegistro) = 'M'
GROUP BY documentobaixa, datamovimento, tipodocumentobaixa, codcliente, codempresa
