"""Column functions: UTF-8 text, JSON scalars, record decoding and encoding."""
