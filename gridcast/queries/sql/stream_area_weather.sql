-- uses: load_area_weather
SELECT * FROM load_area_weather
