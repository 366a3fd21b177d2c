"""Column expressions for JSON text, numbers and UTC time."""
