"""Generic DataFrame operators composed by the warehouse models."""
