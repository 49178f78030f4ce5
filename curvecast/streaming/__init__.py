"""Structured Streaming jobs that update stored results incrementally.

Corrections and late rows are accepted with unbounded delay, so no watermark could bound a state store. The jobs
persist their state in tables instead, and batch processing is idempotent. The final state is therefore
independent of arrival order, batch boundaries and restarts.
"""
