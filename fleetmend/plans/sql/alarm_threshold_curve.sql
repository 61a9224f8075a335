-- Each model's alarms at every cutoff, and its area under the curve by mean ranks.
-- uses: history_at_nodes
WITH scores AS (
    SELECT
        model_id, maintenance, probability,
        rank() OVER (PARTITION BY model_id ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_id, probability) - 1) / 2 AS mean_rank
    FROM history_at_nodes
    WHERE is_leaf
), areas AS (
    SELECT
        model_id,
        (avg(mean_rank) FILTER (maintenance = 1) - (sum(maintenance) + 1) / 2)
            / nullif(sum(1 - maintenance), 0) AS auc
    FROM scores
    GROUP BY ALL
), alarms AS (
    SELECT
        model_id, cutoff,
        count(*) FILTER (probability >= cutoff AND maintenance = 1) AS tp,
        count(*) FILTER (probability >= cutoff AND maintenance = 0) AS fp,
        count(*) FILTER (probability < cutoff AND maintenance = 1) AS fn,
        count(*) FILTER (probability < cutoff AND maintenance = 0) AS tn
    FROM (SELECT DISTINCT model_id, probability AS cutoff FROM scores)
    JOIN scores USING (model_id)
    GROUP BY ALL
)
SELECT
    model_id,
    (row_number() OVER (PARTITION BY model_id ORDER BY cutoff DESC))::INTEGER AS cutoff_no,
    cutoff, tp, fp, fn, tn,
    tp / nullif(tp + fn, 0) AS recall_positive,
    tp / nullif(tp + fp, 0) AS precision_positive,
    fp / nullif(fp + tn, 0) AS false_alarm_rate,
    auc
FROM alarms
JOIN areas USING (model_id)
