"""DataFrame -> DataFrame operators that the jobs compose."""
