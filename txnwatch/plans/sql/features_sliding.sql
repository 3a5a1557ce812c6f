-- Sender features over one-minute windows sliding every 30 seconds.
WITH /*decoded_topic*/
SELECT make_timestamp(window_start_us) AS window_start, make_timestamp(window_start_us + 60000000) AS window_end,
       sender_account, c AS window_transactions_count, a AS window_total_amount,
       f AS window_failed_transactions, ids AS transactions_ids
FROM sliding
