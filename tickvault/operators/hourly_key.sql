-- The hourly archive key of each record's send time (UTC, whole seconds).
SELECT topic, "partition", "offset",
       'json/' || strftime(timezone('UTC', "timestamp"), '%Y/%m/%d/%H') || '/data_'
       || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H-%M-%S') || '.json' AS key
FROM quote_topic
