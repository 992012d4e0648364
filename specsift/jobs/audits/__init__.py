"""Rule audits: coverage gaps, conflicts and change impact analysis."""
