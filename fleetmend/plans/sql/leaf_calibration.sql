-- The stated and the observed risk in each leaf of the current model.
-- uses: matrix_at_leaves
SELECT
    leaf_no, probability,
    count(*) AS matrix_rows,
    count(DISTINCT aircraftid) AS aircraft,
    count(*) FILTER (maintenance = 1) AS observed_positives,
    avg(maintenance) AS observed_share
FROM matrix_at_leaves
WHERE is_current AND ever_interrupted
GROUP BY ALL
