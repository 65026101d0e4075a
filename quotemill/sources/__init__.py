"""Storage layer: input readers, output tables and scratch space."""
