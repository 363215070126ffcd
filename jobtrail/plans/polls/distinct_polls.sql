SELECT DISTINCT * FROM decode_statuses
