"""The 19 warehouse models: staging models, dimensions, facts and reporting marts."""
