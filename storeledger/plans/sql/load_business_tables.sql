-- Rows and repeated rows of each business table.
SELECT 'filiais' AS tabela, CAST((SELECT count(*) FROM filiais) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM filiais) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filiais)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'cdoperc' AS tabela, CAST((SELECT count(*) FROM cdoperc) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM cdoperc) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cdoperc)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'pcontas' AS tabela, CAST((SELECT count(*) FROM pcontas) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM pcontas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pcontas)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'cartcon' AS tabela, CAST((SELECT count(*) FROM cartcon) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM cartcon) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cartcon)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'produto' AS tabela, CAST((SELECT count(*) FROM produto) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM produto) - (SELECT count(*) FROM (SELECT DISTINCT * FROM produto)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'pedidoc' AS tabela, CAST((SELECT count(*) FROM pedidoc) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM pedidoc) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pedidoc)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'pedidoi' AS tabela, CAST((SELECT count(*) FROM pedidoi) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM pedidoi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pedidoi)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'encefat' AS tabela, CAST((SELECT count(*) FROM encefat) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM encefat) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encefat)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'creditos' AS tabela, CAST((SELECT count(*) FROM creditos) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM creditos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM creditos)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'docurec' AS tabela, CAST((SELECT count(*) FROM docurec) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM docurec) - (SELECT count(*) FROM (SELECT DISTINCT * FROM docurec)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'movimen' AS tabela, CAST((SELECT count(*) FROM movimen) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM movimen) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movimen)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'moviban' AS tabela, CAST((SELECT count(*) FROM moviban) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM moviban) - (SELECT count(*) FROM (SELECT DISTINCT * FROM moviban)) AS BIGINT) AS repetidas
UNION ALL
SELECT 'gruprod' AS tabela, CAST((SELECT count(*) FROM gruprod) AS BIGINT) AS linhas, CAST((SELECT count(*) FROM gruprod) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gruprod)) AS BIGINT) AS repetidas
