-- uses: scan_month_league_table
SELECT * FROM scan_month_league_table WHERE brand_rank <= 10
