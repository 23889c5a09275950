"""Reusable DataFrame operators: branch and period selection, ranking and top-k, unpivoting."""
