-- uses: forecast_summary
SELECT * FROM forecast_summary
