-- uses: current_members
SELECT stock_id, ticker, sp500_flag AS was_flagged,
       translate(rtrim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         IN (SELECT ticker FROM current_members) AS sp500_flag
FROM stocks_master
