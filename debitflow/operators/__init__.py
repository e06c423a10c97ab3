"""DataFrame-to-DataFrame building blocks; none of them touches storage."""
