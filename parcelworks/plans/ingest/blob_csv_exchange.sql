SELECT sr_id, tier, service_completion_date, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM requests JOIN request_blobs USING (sr_id)
