"""Row-by-row pure Python reference implementations of all jobs, sharing no code with the library."""
