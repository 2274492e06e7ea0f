-- Each document's tokens and their smoothed log10 frequency among the doc_id listed in training.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id, doc_id IN (SELECT doc_id FROM training) AS learned, words
  FROM $document_words),
tokens AS (
  SELECT doc, doc_id, learned,
    translate(unnest(words || [' ']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
  FROM docs),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE learned GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
  (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
  sum(log10((coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc, doc_id
