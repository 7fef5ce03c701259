-- Both amounts read as 32-bit floats.
WITH {{statement}}
SELECT txn_id, w_amt_f AS withdrawal_amt_f, d_amt_f AS deposit_amt_f FROM st
