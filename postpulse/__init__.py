"""Sentiment and trend analytics for large archives of social-media posts, on Apache Spark."""
