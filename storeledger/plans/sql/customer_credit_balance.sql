-- Store credit issued and applied per tax ID, branch and customer.
SELECT rtrim(f.cgc) AS cgc, f.nomeempresa AS TEXTO_FILIAL, c.codcliente,
       CAST(sum(CASE WHEN rtrim(c.tiporegistro) = 'C' THEN c.valormovimento END) AS DECIMAL(38,4)) AS emitido,
       CAST(sum(CASE WHEN rtrim(c.tiporegistro) = 'M' THEN c.valormovimento END) AS DECIMAL(38,4)) AS aproveitado,
       CAST(coalesce(sum(CASE WHEN rtrim(c.tiporegistro) = 'C' THEN c.valormovimento END), 0)
            - coalesce(sum(CASE WHEN rtrim(c.tiporegistro) = 'M' THEN c.valormovimento END), 0) AS DECIMAL(38,4)) AS saldo
FROM creditos c JOIN filiais f ON f.codempresa = c.codempresa
WHERE rtrim(c.tiporegistro) IN ('C', 'M') AND f.cgc IS NOT NULL
GROUP BY rtrim(f.cgc), f.nomeempresa, c.codcliente
