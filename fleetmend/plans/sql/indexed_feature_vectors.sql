-- Each usable line as a vector, with categories and label coded.
-- uses: load_history_matrix, history_values, feature_categories
SELECT
    line_id, maintenance,
    CASE WHEN (SELECT avg(maintenance) FROM load_history_matrix) > 0.5
         THEN 1 - maintenance ELSE maintenance END AS indexed_label,
    list(value ORDER BY feature_no) AS features,
    list(if(categorical, list_position(categories, value) - 1, value) ORDER BY feature_no)
        AS indexed_features
FROM history_values
JOIN feature_categories USING (feature)
GROUP BY line_id, maintenance
