"""Domain-agnostic DataFrame operators: joins, ranking, quantiles and graph algorithms."""
