"""On-demand reports, computed in a single pass with one row per requested site, day or period."""
