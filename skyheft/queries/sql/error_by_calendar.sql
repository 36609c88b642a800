-- uses: calendar_slices as slices, slice_errors
SELECT * FROM slice_errors
