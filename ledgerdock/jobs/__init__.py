"""Jobs that modify the warehouse: data loads, audit logging and table maintenance."""
