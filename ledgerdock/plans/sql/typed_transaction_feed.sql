SELECT * EXCLUDE (arrival, reasons) FROM typed_transactions
