"""Structured Streaming jobs: the fact, the yearly report and the address classes kept current as rows arrive."""
