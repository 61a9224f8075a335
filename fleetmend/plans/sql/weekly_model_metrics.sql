-- Each model's results per week of the labelled matrix.
-- uses: matrix_at_leaves
SELECT
    *,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fn, 0) AS recall_positive,
    tp / nullif(tp + fp, 0) AS precision_positive
FROM (
    SELECT
        model_id,
        date_trunc('week', timeid)::DATE AS week_start,
        count(*) FILTER (prediction = 1 AND maintenance = 1) AS tp,
        count(*) FILTER (prediction = 1 AND maintenance = 0) AS fp,
        count(*) FILTER (prediction = 0 AND maintenance = 1) AS fn,
        count(*) FILTER (prediction = 0 AND maintenance = 0) AS tn
    FROM matrix_at_leaves
    WHERE ever_interrupted
    GROUP BY ALL
)
