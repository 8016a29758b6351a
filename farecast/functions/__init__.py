"""Column expressions shared by the operators; all run inside whole-stage codegen."""
