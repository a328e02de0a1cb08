"""Scalar ``Column``-to-``Column`` transformations using built-in Spark expressions."""
