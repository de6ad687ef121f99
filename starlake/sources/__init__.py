"""Readers and writers: input tables, raw ledgers, the JSON-lines lake, listings and fetch logs."""
