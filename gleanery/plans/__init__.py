"""Jobs and reports built from the functions, operators and sources packages."""
