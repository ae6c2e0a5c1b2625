"""DataFrame operators: normalisers, conform, staging, star loads, quality checks and series."""
