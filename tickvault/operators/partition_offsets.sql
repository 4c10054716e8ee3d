-- Per topic partition: record count, offset range, offset gaps and send-time range.
SELECT topic, "partition", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM quote_topic
GROUP BY topic, "partition"
