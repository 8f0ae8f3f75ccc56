"""Sentiment scorers and the topic model."""
