"""Quoting for the parts of a SQL statement that cannot be passed as parameters."""


def quoted_name(identifier: str) -> str:
    """Escape and backtick-quote a dataset, table or column name."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
