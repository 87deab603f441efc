SELECT count(*) AS records, CAST(ceil(count(*) / 100.0) AS BIGINT) AS batches FROM staged_posts
