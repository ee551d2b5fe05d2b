-- uses: stored_margins
WITH years AS (
  SELECT stock_id, sector, period_end, greatest(-100, least(100, margin)) AS margin_pct,
         if(period_end - lag(period_end) OVER w BETWEEN 350 AND 380, lag(margin_pct) OVER w, NULL) AS earlier,
         lead(period_end) OVER w IS NULL AS is_latest
  FROM stored_margins WHERE period_type = 'annual' AND revenue > 0 AND net_income IS NOT NULL
  WINDOW w AS (PARTITION BY stock_id ORDER BY period_end)),
fits AS (
  SELECT sector, count(earlier) AS training_pairs, count(DISTINCT earlier) AS spread,
         regr_slope(margin_pct, earlier) AS slope, regr_intercept(margin_pct, earlier) AS intercept
  FROM years GROUP BY sector)
SELECT stock_id, sector, period_end, margin_pct, training_pairs,
       if(spread > 1, intercept + slope * margin_pct, NULL) AS forecast_pct
FROM years JOIN fits USING (sector) WHERE is_latest
