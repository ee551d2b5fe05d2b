-- Each distinct download with its JSON document, which is null if the payload is unreadable.
WITH parsed AS (
  SELECT DISTINCT ticker, fetched_at, if(json_valid(payload), payload, 'null')::JSON AS json_value
  FROM statement_payloads),
misshapen AS (
  SELECT DISTINCT ticker, fetched_at, true AS is_misshapen
  FROM parsed, json_tree(json_value) AS node
  WHERE node.type <> 'NULL'
    AND CASE regexp_replace(regexp_replace(node.fullkey, '\d+\]', ']', 'g'), '^\$\.(annual|quarterly)', '@')
          WHEN '@' THEN node.type <> 'ARRAY'
          WHEN '@[]' THEN node.type <> 'OBJECT'
          WHEN '@[].period_end' THEN node.type <> 'VARCHAR'
          WHEN '@[].items' THEN node.type <> 'ARRAY'
          WHEN '@[].items[]' THEN node.type <> 'OBJECT'
          WHEN '@[].items[].name' THEN node.type <> 'VARCHAR'
          WHEN '@[].items[].value' THEN node.type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') END)
SELECT ticker, fetched_at, fetched_at = max(fetched_at) OVER (PARTITION BY ticker) AS is_latest,
       if(json_type(json_value) = 'OBJECT' AND is_misshapen IS NULL, json_value, NULL) AS document
FROM parsed LEFT JOIN misshapen USING (ticker, fetched_at)
