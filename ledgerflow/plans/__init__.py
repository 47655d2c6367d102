"""Jobs: each reads the tables of a folder, runs operators and returns or writes the result."""
