-- Typed files hold no unreadable record, and these have no subfolders.
SELECT table_name, '' AS delivery, count(*) AS records_read, count(*) AS rows_staged, 0::BIGINT AS rows_quarantined,
       sum(null_cells)::BIGINT AS null_cells, sum(text_length)::BIGINT AS text_length, coalesce(sum(amount), 0) AS amount
FROM ${hourly_records}
GROUP BY 1
