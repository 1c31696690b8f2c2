"""Scalar column expressions: lenient conversion, calendar parts, exact means, collation."""
