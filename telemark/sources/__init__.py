"""Table loading and parsing of landed semicolon export lines."""
