"""Column-level functions: text splitting, date and time parsing, keys, JSON and messages."""
