"""Delivery time, cancellation and demand models, trained only on orders before a cutoff date."""
