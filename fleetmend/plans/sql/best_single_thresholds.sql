-- Each feature's most accurate rule of the form "alarm above a threshold".
-- uses: history_values
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM (
    SELECT DISTINCT
        feature,
        value AS threshold,
        (sum(maintenance) OVER whole - sum(maintenance) OVER quiet)::BIGINT AS tp,
        (sum(1 - maintenance) OVER whole - sum(1 - maintenance) OVER quiet)::BIGINT AS fp,
        (sum(maintenance) OVER quiet)::BIGINT AS fn,
        (sum(1 - maintenance) OVER quiet)::BIGINT AS tn
    FROM history_values
    WINDOW whole AS (PARTITION BY feature), quiet AS (PARTITION BY feature ORDER BY value)
)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY tp + tn DESC, threshold) = 1
