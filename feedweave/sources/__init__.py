"""Reading stored tables and writing versioned state, errors and requests."""
