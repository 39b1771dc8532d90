"""Column-level functions and constants of the trip data model."""
