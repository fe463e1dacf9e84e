"""End-to-end jobs: each reads its inputs, runs operators and models, and writes the results."""
