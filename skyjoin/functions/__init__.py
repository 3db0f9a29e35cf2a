"""Column expressions: sky geometry and object ids."""
