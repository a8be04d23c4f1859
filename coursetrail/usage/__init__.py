"""Platform usage metrics that provide a baseline for evaluating individual records."""
