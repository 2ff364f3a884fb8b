"""DataFrame-in, DataFrame-out operators: validation, normalisation, deduplication,
statistics, pairs, graphs, ratings, sketches and sequences."""
