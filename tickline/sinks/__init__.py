"""Writers: keyed append-only ledgers, replaceable tables and state logs."""
