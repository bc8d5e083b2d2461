"""Column expressions and row-wise codecs. None of them trigger a shuffle."""
