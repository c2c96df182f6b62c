"""Row-level utilities: SQL expression builders and numpy helpers that run on executors."""
