-- The events that the classifier scores, with their latest decided verdict.
SELECT DISTINCT event_id, label
FROM flight_states
LEFT JOIN (
    SELECT DISTINCT ON (event_id) event_id, is_fault AS label FROM anomaly_reviews
    WHERE is_fault IS NOT NULL
    ORDER BY reviewed_at DESC, review_id DESC
) USING (event_id)
WHERE ingestion_date >= '2024-03-07'
