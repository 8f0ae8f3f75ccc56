"""Hashtag trend and sentiment analysis for social media feeds, built on Apache Spark."""

__version__ = "0.1.0"
