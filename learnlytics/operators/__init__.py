"""DataFrame-to-DataFrame building blocks of the learning-analytics jobs."""
