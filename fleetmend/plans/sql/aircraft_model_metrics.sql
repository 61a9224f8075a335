-- The current model's results per aircraft.
-- uses: matrix_at_leaves
SELECT
    *,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    tp / nullif(tp + fn, 0) AS recall_positive,
    tn / nullif(tn + fp, 0) AS recall_negative,
    tp / nullif(tp + fp, 0) AS precision_positive,
    tn / nullif(tn + fn, 0) AS precision_negative,
    1 - accuracy AS test_error
FROM (
    SELECT
        aircraftid, ever_interrupted,
        count(*) FILTER (prediction = 1 AND maintenance = 1) AS tp,
        count(*) FILTER (prediction = 1 AND maintenance = 0) AS fp,
        count(*) FILTER (prediction = 0 AND maintenance = 1) AS fn,
        count(*) FILTER (prediction = 0 AND maintenance = 0) AS tn
    FROM matrix_at_leaves
    WHERE is_current
    GROUP BY ALL
)
