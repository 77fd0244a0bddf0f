"""Composite jobs built from the operators: summaries, layers, manifests, the batch run."""
