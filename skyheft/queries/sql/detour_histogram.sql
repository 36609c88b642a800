-- uses: detour_samples as samples, histogram_bins
SELECT * EXCLUDE (name) FROM histogram_bins
