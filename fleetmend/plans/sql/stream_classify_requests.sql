-- The stream ends with the same answers as the scheduled job.
-- uses: classify_requests
SELECT * FROM classify_requests
