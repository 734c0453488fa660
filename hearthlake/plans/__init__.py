"""DataFrame-to-DataFrame transformations for each pipeline stage, with no I/O."""
