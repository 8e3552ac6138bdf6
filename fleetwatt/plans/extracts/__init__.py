"""Sources that are copied into the warehouse without business rules."""
