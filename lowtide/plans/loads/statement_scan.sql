-- uses: payload_entries
SELECT ticker, fetched_at, period_type, source_seq, (generate_subscripts(items, 1) - 1)::INTEGER AS item_seq,
       period_end, unnest(items).name AS line_item, unnest(items).value AS amount
FROM payload_entries
UNION ALL
SELECT ticker, fetched_at, period_type, source_seq, -1, period_end, NULL, NULL
FROM payload_entries WHERE coalesce(len(items), 0) = 0
