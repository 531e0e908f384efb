"""Generic DataFrame transformations, parameterized by a feed spec."""
