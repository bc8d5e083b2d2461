"""DataFrame transformations: the analyses and their building blocks."""
