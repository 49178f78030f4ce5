-- Every request once.
SELECT DISTINCT * FROM rec_requests
