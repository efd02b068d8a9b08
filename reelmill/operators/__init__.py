"""Generic DataFrame operators. They take columns and rules as arguments and contain no film-specific logic."""
