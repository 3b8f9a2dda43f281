"""Named jobs: each reads the input tables from a source folder and runs one plan end to end."""
