-- uses: current_members
SELECT ticker, urls, if(regexp_matches(ticker, '[$-]'), 'banned_character', 'not_in_master') AS reason
FROM current_members
WHERE ticker NOT IN (
  SELECT translate(rtrim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  FROM stocks_master)
