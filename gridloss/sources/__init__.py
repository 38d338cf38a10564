"""Readers of the stored tables, CSV exports, JDBC tables and posted JSON records."""
