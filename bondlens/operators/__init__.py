"""DataFrame-to-DataFrame operators of the inspection and table jobs."""
