WITH fetches AS (
  SELECT to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS hour_start, count(*) AS copies,
         make_timestamp(epoch_us(fetched_at))::DATE - price_date AS delay,
         NOT coalesce(bool_or(isfinite(price_close)), false) AS is_blank
  FROM price_bars GROUP BY ticker, price_date, fetched_at)
SELECT hour_start, sum(copies)::BIGINT AS delivered, count(*) AS distinct_rows,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (is_blank) AS blank_rows,
       max(delay)::INTEGER AS max_delay_days
FROM fetches GROUP BY hour_start
