"""Readers and sinks: parquet tables, symbol lists, bar CSV text, landings and topics."""
