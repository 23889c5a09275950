"""The reports, one module per subject; ``plans/sql`` holds their reference SQL."""
