-- uses: time_in_stage
SELECT * FROM time_in_stage
