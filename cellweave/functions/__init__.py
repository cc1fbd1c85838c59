"""Column functions on vectors, and their supporting Arrow and NumPy helpers."""
