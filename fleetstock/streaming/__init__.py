"""Structured Streaming jobs over the change-event feed and the replenishment queue."""
