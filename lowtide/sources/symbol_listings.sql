-- The data lines of the symbol files, each with the reason that keeps it out of the master, if any.
WITH fields AS (
  SELECT file_name, line_no,
         translate(trim(split_part(line_text, '|', 1), ' '),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
         nullif(trim(split_part(line_text, '|', 2), ' '), '') AS ticker_name,
         CASE WHEN ticker = '' THEN 'empty_symbol' WHEN regexp_matches(ticker, '[.$-]') THEN 'banned_character'
              WHEN length(ticker) > 16 THEN 'symbol_too_long'
              WHEN length(ticker_name) > 255 THEN 'name_too_long' END AS fault
  FROM symbol_lines
  WHERE line_no <> 1 AND trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'File Creation Time'))
SELECT *, coalesce(fault, if(row_number() OVER same_ticker > 1, 'repeated', NULL)) AS reason
FROM fields WINDOW same_ticker AS (PARTITION BY ticker, fault ORDER BY file_name, line_no)
