"""Writers: archive layouts, per-symbol CSV, the ledger and JSON array files."""
