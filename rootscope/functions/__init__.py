"""Column expressions shared by the operators: tags, time text, size-checked broadcasts, ranks."""
