"""Row-level column expressions, evaluated independently for each ad."""
