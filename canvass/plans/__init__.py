"""Named jobs and report tables built from the operators."""
