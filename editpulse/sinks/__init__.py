"""Writers for result tables and outgoing messages."""
