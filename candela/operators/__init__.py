"""DataFrame-to-DataFrame operators over bars, trades and payloads."""
