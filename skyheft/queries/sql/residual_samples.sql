-- uses: line_residuals
SELECT 'residual' AS name, residual AS x, 50 AS bins FROM line_residuals
