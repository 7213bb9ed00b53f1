"""Storage layer: tables, the warehouse that groups them, and scratch space."""
