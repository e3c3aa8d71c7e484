"""DataFrame operators: staging, dimensions, facts, roll-ups, checks and merges."""
