"""Jobs that combine operators with writes: loads, merges, repairs and audit runs."""
