-- The ledger's rules, one row of every account at a time, from the states in the second input.
WITH RECURSIVE
marked AS MATERIALIZED (
    SELECT account, pos, kind, tx, amount, count(*) OVER (PARTITION BY account, tx) > 1 AS recurs FROM $input
),
state AS (
    SELECT
        account, 0::BIGINT AS pos, '' AS outcome, 0::DECIMAL(28, 4) AS moved, available, held, locked,
        []::BIGINT[] AS deposit_ids, []::DECIMAL(28, 4)[] AS deposit_amounts,
        []::BIGINT[] AS paid_ids, []::BIGINT[] AS disputed_ids
    FROM $second_input
    UNION ALL
    SELECT
        account, pos, verdict, delta,
        CASE WHEN verdict <> 'no_account' THEN coalesce(available, 0) + CASE
            WHEN kind IN ('deposit', 'resolve') THEN delta WHEN kind = 'chargeback' THEN 0 ELSE -delta END END,
        CASE WHEN verdict <> 'no_account' THEN coalesce(held, 0) + CASE
            WHEN kind IN ('resolve', 'chargeback') THEN -delta WHEN kind = 'dispute' THEN delta ELSE 0 END END,
        CASE WHEN verdict <> 'no_account' THEN coalesce(locked, false) OR done = 'chargeback' END,
        CASE WHEN done = 'deposit' AND recurs THEN list_append(deposit_ids, tx) ELSE deposit_ids END,
        CASE WHEN done = 'deposit' AND recurs THEN list_append(deposit_amounts, delta) ELSE deposit_amounts END,
        CASE WHEN done = 'withdraw' AND recurs THEN list_append(paid_ids, tx) ELSE paid_ids END,
        CASE
            WHEN done = 'dispute' THEN list_append(disputed_ids, tx)
            WHEN done IN ('resolve', 'chargeback') THEN list_filter(disputed_ids, lambda id: id <> tx)
            ELSE disputed_ids
        END
    FROM (
        SELECT
            marked.*,
            state.* EXCLUDE (account, pos, outcome, moved),
            CASE
                WHEN locked IS NULL AND kind <> 'deposit' THEN 'no_account'
                WHEN kind IN ('deposit', 'withdraw') AND locked THEN 'account_locked'
                WHEN kind = 'deposit' AND list_contains(deposit_ids, tx) THEN 'duplicate_tx'
                WHEN kind = 'withdraw' AND list_contains(paid_ids, tx) THEN 'duplicate_tx'
                WHEN amount <= 0 THEN 'non_positive_amount'
                WHEN kind = 'withdraw' AND amount > available THEN 'insufficient_funds'
                WHEN kind = 'dispute' AND list_contains(disputed_ids, tx) THEN 'already_disputed'
                WHEN kind = 'dispute' AND NOT list_contains(deposit_ids, tx) THEN 'unknown_deposit'
                WHEN kind IN ('resolve', 'chargeback') AND NOT list_contains(disputed_ids, tx) THEN 'not_disputed'
                ELSE 'applied'
            END AS verdict,
            CASE WHEN verdict = 'applied' THEN kind ELSE '' END AS done,
            CASE WHEN done = '' THEN 0 ELSE coalesce(amount, deposit_amounts[list_position(deposit_ids, tx)]) END
                AS delta
        FROM state
        JOIN marked ON marked.account = state.account AND marked.pos = state.pos + 1
    )
)
SELECT entry.*, outcome, moved, available, held, CAST(available + held AS DECIMAL(28, 4)) AS total, locked
FROM $input AS entry
JOIN state USING (account, pos)
