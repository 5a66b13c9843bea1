"""Operators that turn raw text into training data, and their queries.

Nothing else in drydock imports this subpackage; it uses drydock's session
helpers for the shared working folder, and its running totals.
"""
