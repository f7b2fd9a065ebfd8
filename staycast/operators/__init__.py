"""DataFrame transformations for features, sampling, metrics and reports."""
