-- The days of the earlier matrix whose label window had ended.
-- uses: matrix_before_cutoff
SELECT * FROM matrix_before_cutoff WHERE timeid + 7 < DATE '2024-03-01'
