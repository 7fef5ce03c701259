-- Replies with an HTTP status other than 200 or 202.
SELECT request_id, run_date, http_status, body FROM fx_responses
WHERE http_status IS NOT NULL AND http_status NOT IN (200, 202)
