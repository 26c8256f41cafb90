"""Generic DataFrame operators: survivor rows, global ranks, group totals, top-k, type conversion."""
