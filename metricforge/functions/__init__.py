"""Reusable column helpers shared by the operators."""
