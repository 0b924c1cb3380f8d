-- uses: load_price_files
SELECT * FROM load_price_files
