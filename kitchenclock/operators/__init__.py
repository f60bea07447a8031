"""Stateless DataFrame transformations. They persist nothing except scratch data."""
