-- What each of five text filters removes at each place of every order, per source (DuckDB).
WITH text_words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS words
  FROM documents),
failures AS (
  SELECT t.doc_id, part,
         [len(words) < 50,
          100 * len(list_distinct(words)) < 65 * len(words),
          100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body),
          regexp_matches(body, '[#$%&*|]'),
          EXISTS (FROM documents d WHERE coalesce(d.text, '') = body AND d.doc_id < t.doc_id)] AS fails,
         EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND l.quality = 1) AS good,
         EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND l.toxic = 1) AS toxic
  FROM text_words t),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS f),
orders AS (
  SELECT [a.f, b.f, c.f, d.f, e.f] AS ord
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (SELECT ord, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
judged AS (
  SELECT part, ord, step, ord[step] AS f, fails[ord[step]] AS fails_here, good, toxic,
         len(list_filter(ord[1:step - 1], lambda x: fails[x])) > 0 AS gone,
         len(list_filter(fails, lambda x: x)) AS n_fails
  FROM failures, steps),
counts AS (
  SELECT part, ord, step, f,
         count(*) FILTER (NOT fails_here AND NOT gone) AS kept,
         count(*) FILTER (fails_here AND NOT gone) AS removed,
         count(*) FILTER (fails_here AND gone) AS redundant,
         count(*) FILTER (fails_here AND n_fails = 1) AS unique_fails,
         count(*) FILTER (fails_here AND NOT gone AND good) AS good_lost,
         count(*) FILTER (fails_here AND NOT gone AND toxic) AS toxic_lost
  FROM judged GROUP BY ALL)
SELECT part, array_to_string(list_transform(ord, lambda x: chr(64 + x)), '') AS filter_order, step,
       kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts
