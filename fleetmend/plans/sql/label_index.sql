-- The label texts, numbered by frequency.
SELECT
    maintenance,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS row_share,
    (row_number() OVER (ORDER BY count(*) DESC, maintenance) - 1)::INTEGER AS indexed_label
FROM history_matrix
WHERE maintenance IS NOT NULL
GROUP BY maintenance
