"""End-to-end jobs: each reads the named tables of a data folder and returns the
job's result as a DataFrame (lazy unless a step needs a size check)."""
