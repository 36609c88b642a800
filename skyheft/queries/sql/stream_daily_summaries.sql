-- uses: summarize_daily_files
SELECT * FROM summarize_daily_files
