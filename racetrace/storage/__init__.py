"""Output storage: shared work folders, versioned tables with ready markers, and catalog tables."""
