"""DataFrame -> DataFrame transforms. Each works on batch and, where it has
no global ordering, on streaming DataFrames alike."""
