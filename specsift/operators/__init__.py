"""DataFrame transforms: cleaning stages and skew-tolerant building blocks."""
