"""Table operations: loading, merging, quarantining rows, auditing and bulk planning."""
