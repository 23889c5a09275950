"""Business tables, registry documents and stored report results."""
