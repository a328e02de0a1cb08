"""Profile, clean, warehouse, search and monitor property listings with PySpark."""
