"""Job specifications and the runner that executes their read, transform and write steps."""
