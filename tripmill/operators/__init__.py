"""Generic DataFrame transformations that are independent of the trip schema and handle skew."""
