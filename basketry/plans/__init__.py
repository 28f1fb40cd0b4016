"""The retail jobs: reports, integrity checks, quality lists, analytics,
loads, generators and models, each a DataFrame plan over the raw tables."""
