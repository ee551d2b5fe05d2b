-- uses: price_load
SELECT * FROM price_load
