SELECT feed, year, month, day, hour, strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM {{feed_documents}}
