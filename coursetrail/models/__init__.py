"""Models trained on the web logs to impute missing values and flag records for review."""
