-- uses: stored_margins
SELECT stock_id, period_end, sector, year(period_end)::INTEGER AS fiscal_year,
       rounded::DECIMAL(26, 2) AS net_margin_pct, count(*) OVER (PARTITION BY sector, fiscal_year) AS peers,
       rank() OVER (PARTITION BY sector, fiscal_year ORDER BY rounded DESC) AS margin_rank
FROM stored_margins WHERE period_type = 'annual' AND revenue > 0 AND net_income IS NOT NULL
