"""Column expressions: item text, number rendering, hashed tokens, weights, epochs, vector checks."""
