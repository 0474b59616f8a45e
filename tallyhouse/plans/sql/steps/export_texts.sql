SELECT unnest([available, held, total]) AS amount FROM account_exports
