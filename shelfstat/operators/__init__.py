"""DataFrame-to-DataFrame jobs: profiling, integrity, features, embedding, encoding, models."""
