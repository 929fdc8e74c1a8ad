-- uses: monthly_brand_ranks
SELECT * FROM monthly_brand_ranks WHERE brand_rank <= 10
