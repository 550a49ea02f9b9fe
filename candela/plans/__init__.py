"""Multi-step jobs and physical-plan helpers (join strategy, lineage cuts)."""
