-- Each transaction with the totals of both sliding windows containing it.
WITH /*decoded_topic*/
SELECT t.transaction_id, make_timestamp(t.window_start_us) AS window_start, t.sender_account,
       w.c AS window_transactions_count, w.a AS window_total_amount, w.f AS window_failed_transactions
FROM tx_windows t JOIN sliding w USING (window_start_us, sender_account)
