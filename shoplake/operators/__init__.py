"""DataFrame-to-DataFrame building blocks of the shop's jobs."""
