"""Create a masked test copy in which each patient is pseudonymized consistently across databases."""
