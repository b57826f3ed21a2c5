"""Structured Streaming jobs: key profile of a stream, late arrivals per
event day, the worklist from arriving registry jobs, and the change-aware
upsert of a stream of profile rows."""
