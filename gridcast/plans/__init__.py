"""Feed-specific DataFrame transformations from raw data to hourly series, matrices and reports."""
