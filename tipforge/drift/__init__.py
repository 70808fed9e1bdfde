"""Data drift monitoring: compare each chunk of new data with a model's training data."""
