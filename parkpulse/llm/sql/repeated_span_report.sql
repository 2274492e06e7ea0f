-- The words of each document that no repeated window of 35 words covers.
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM $document_words),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
  SELECT doc, place, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size
  FROM placed WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeated AS (SELECT doc, place FROM windows WHERE size = 35 QUALIFY count(*) OVER (PARTITION BY run) > 1),
covered AS (SELECT DISTINCT doc, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
  SELECT doc, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
  FROM placed ANTI JOIN covered USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
