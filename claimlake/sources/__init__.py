"""Where data comes from and where layers live: source extracts, the run log, and the
bronze and silver catalog tables."""
