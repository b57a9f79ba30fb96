SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_ts, line
FROM click_lines
