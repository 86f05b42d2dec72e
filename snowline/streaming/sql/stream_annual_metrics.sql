-- uses: annual_metrics
SELECT * FROM annual_metrics
