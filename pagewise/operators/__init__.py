"""DataFrame-to-DataFrame operators over clicks, event logs and the catalogue."""
