"""Catalog tables: listings, listing history, products, prices and shops."""
