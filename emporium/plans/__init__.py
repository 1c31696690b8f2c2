"""The warehouse built from the operators: staging, dimensions, facts, reports, checks and jobs."""
