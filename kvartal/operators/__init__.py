"""DataFrame-to-DataFrame building blocks of the listing jobs."""
