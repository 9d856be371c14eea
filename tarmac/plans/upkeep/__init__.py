"""Store-wide maintenance: setup, audits and inbox processing."""
