"""Models trained on the ledger and the panel history."""
