"""Column expressions: time handling and text helpers."""
