"""DataFrame -> DataFrame operators: cleaning, keys, models, analytics, checks, faults, synthesis."""
