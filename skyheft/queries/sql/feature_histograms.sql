-- uses: feature_samples as samples, histogram_bins
SELECT name AS feature_name, * EXCLUDE (name) FROM histogram_bins
