"""DataFrame-to-DataFrame building blocks: ingest, trends, hashtags, metrics, model, sketches, storage."""
