"""Models trained on the catalog and purchase history, with their evaluation metrics."""
