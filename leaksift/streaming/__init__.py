"""Structured Streaming jobs. Text is scanned before any shuffle, so state never contains raw secrets."""
