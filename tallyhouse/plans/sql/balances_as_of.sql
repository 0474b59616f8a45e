SELECT inquiry_id, inquiry.client, as_of, locked IS NOT NULL AS has_account, available, held, total, locked
FROM balance_inquiries AS inquiry
LEFT JOIN $journal AS entry ON entry.client = inquiry.client AND entry.effective_at <= inquiry.as_of
QUALIFY row_number() OVER (PARTITION BY inquiry_id ORDER BY pos DESC) = 1
