SELECT * EXCLUDE (arrival) FROM last_accounts
