"""Table-level operators: ``DataFrame -> DataFrame`` functions for ``DataFrame.transform``."""
