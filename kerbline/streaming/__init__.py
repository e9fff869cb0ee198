"""Streaming over the trip event log: decoding, event-time fare windows, late events, and exactly-once delivery."""
