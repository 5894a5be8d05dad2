SELECT feed, strftime(fetched, '%Y') AS year, strftime(fetched, '%m') AS month,
       strftime(fetched, '%d') AS day,
       strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS fetched FROM static_polls)
