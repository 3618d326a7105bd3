SELECT * FROM feed_metric_rows
