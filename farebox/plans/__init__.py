"""The trip model and the jobs built from the operators."""
