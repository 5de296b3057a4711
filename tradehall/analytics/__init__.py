"""Reports across accounts, catalog and purchases. Each report takes DataFrames and returns a DataFrame."""
