"""Structured Streaming components: exactly-once tables, serving histories and online learning."""
