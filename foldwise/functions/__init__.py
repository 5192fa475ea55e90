"""Column expressions and scale-safe primitives shared by the operators."""
