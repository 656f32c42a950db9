"""Web traffic by location, age and gender."""
