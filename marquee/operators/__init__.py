"""Column-generic DataFrame operators: take frames and column names, return frames or columns."""
