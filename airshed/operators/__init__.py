"""DataFrame-to-DataFrame operators over feed readings, payloads and model tables."""
