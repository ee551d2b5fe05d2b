-- Every annual and quarterly entry of every readable download.
-- uses: payload_documents
WITH arrays AS (
  SELECT ticker, fetched_at, is_latest, period_type,
         from_json(document -> period_type,
                   '[{"period_end": "VARCHAR", "items": [{"name": "VARCHAR", "value": "DOUBLE"}]}]') AS entries
  FROM payload_documents, (VALUES ('annual'), ('quarterly')) AS kinds(period_type)),
listed AS (
  SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS place FROM arrays)
SELECT ticker, fetched_at, is_latest, period_type, place::INTEGER AS source_seq, entry.items AS items,
       if(regexp_matches(entry.period_end, '^\d{4}-\d{2}-\d{2}'),
          TRY_CAST(left(entry.period_end, 10) AS DATE), NULL) AS period_end
FROM listed
