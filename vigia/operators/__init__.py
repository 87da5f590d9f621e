"""DataFrame-to-DataFrame operators: quality rules, silver, marts, profiles, metrics."""
