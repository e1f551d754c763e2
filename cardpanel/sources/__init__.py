"""Readers and writers: the account sheet, delimited exports, the offline
feature table, the online feature store snapshots and saved models."""
