"""Column builders: calendar labels, identifier check digits and safe arithmetic."""
