"""Sources: the landing directory (as a file list plus its text lines), the
processed-file ledger, the target dimension and the audit log."""
