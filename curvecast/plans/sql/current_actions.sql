-- The last notice of every action that has not been withdrawn, with a split's multiplier.
SELECT *, if(kind = 'split' AND old_shares > 0 AND new_shares > 0, old_shares / new_shares, NULL) AS split_by
FROM corporate_actions
QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1
    AND status IS DISTINCT FROM 'withdrawn'
