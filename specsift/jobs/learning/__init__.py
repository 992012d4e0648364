"""Models that predict what the rules cannot resolve. Each reserves a holdout set for evaluation."""
