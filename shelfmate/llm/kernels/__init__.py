"""NumPy and Arrow kernels that each process a bounded amount of data: a batch of texts, a tile or a sample."""
