"""Per-series forecast models. Fitted models are stored in a table and stay on the cluster."""
