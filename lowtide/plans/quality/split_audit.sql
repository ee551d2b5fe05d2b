-- uses: price_load, announced_splits
WITH bars AS (
  SELECT stock_id, price_date, price_close::DECIMAL(30, 4) AS own,
         lag(price_date) OVER days AS previous_date, lag(own) OVER days AS previous,
         list(own) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
         list(own) OVER (days ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS later
  FROM price_load WHERE price_close > 0 WINDOW days AS (PARTITION BY stock_id ORDER BY price_date)),
steps AS (
  SELECT *, previous::DOUBLE / own::DOUBLE AS step,
         (SELECT product(ratio) FROM announced_splits s
          WHERE s.stock_id = bars.stock_id AND effective_date > previous_date AND effective_date <= price_date
         ) AS announced_ratio
  FROM bars WHERE previous IS NOT NULL)
SELECT stock_id, price_date, step, announced_ratio,
       CASE WHEN step / announced_ratio BETWEEN 0.85 AND 1.15 THEN 'confirmed'
            WHEN announced_ratio IS NOT NULL THEN 'not_shown'
            WHEN len(earlier) < 3 OR len(later) < 3 THEN 'undecided'
            WHEN list_min(earlier) >= 1.3 * list_max(later) OR list_min(later) >= 1.3 * list_max(earlier)
              THEN 'suspected'
            ELSE 'transient' END AS status
FROM steps WHERE announced_ratio IS NOT NULL OR previous >= 1.3 * own OR own >= 1.3 * previous
