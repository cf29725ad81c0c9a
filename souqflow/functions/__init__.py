"""Column-level helpers: JSON reading, phone forms, addresses and text forms."""
