"""Column expressions: strict JSON access, tag splitting and UTC calendar arithmetic."""
