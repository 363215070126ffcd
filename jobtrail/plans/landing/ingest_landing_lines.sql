SELECT line_id, feed, verdict, submission_id, batch_id, seq, event_time FROM landing_records
