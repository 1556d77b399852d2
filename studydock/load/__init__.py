"""Load landing files into the store and track processed files in the ledger."""
