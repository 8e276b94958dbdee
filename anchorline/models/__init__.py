"""Models fitted on feature tables."""
