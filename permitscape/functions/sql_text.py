"""Format identifiers and numeric literals for expressions that are clearer as SQL strings."""


def quoted(column: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a number as a SQL double without loss of precision."""
    return f"double('{float(value)!r}')"
