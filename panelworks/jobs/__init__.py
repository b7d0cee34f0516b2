"""Workflows that modify stored tables: the participant import, merges and ledger maintenance."""
