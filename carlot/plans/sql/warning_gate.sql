SELECT 'estados' AS tabela, 'unique:id_estados' AS verificacao, count(*) AS falhas
FROM (SELECT id_estados FROM estados WHERE id_estados IS NOT NULL
      GROUP BY id_estados HAVING count(*) > 1) AS repeated
HAVING count(*) > 0
