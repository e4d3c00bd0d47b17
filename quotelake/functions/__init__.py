"""Column expressions that parse raw strings into ids, names, numbers and timestamps."""
